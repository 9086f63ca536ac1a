"""Answer requests over many runs, calling a service again only once its last good reply is old.

Requests are walked in the order of their times, each URL's one after another, with the reply
kept from earlier runs in front. Only the walk's own few values are in memory.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOOD_STATUS = 200
MAX_AGE = datetime.timedelta(days=7)
ANSWER_SCHEMA = ("request_id long, url string, requested_at timestamp, fetched boolean, source_request_id long, "
                 "status int, body string")
KEPT_SCHEMA = "url string, fetched_at timestamp, source_request_id long, status int, body string"


def recorded_reply(request) -> dict:
    """Take a reply that was recorded beforehand and joined to the request."""
    return {"status": None if pd.isna(request.recorded_status) else int(request.recorded_status), "body": request.recorded_body}


def answer_requests(requests: DataFrame, kept: DataFrame, fetch: Callable[[object], dict] = recorded_reply,
                    max_age: datetime.timedelta = MAX_AGE) -> DataFrame:
    """The reply to every request with a URL, and which request fetched it.

    ``requests`` has ``request_id``, ``url`` and ``requested_at``; ``fetch`` gets a request as a
    named tuple and returns ``status`` and ``body``. ``kept`` are the good replies of earlier
    runs (:func:`good_replies`). A reply is used while it is younger than ``max_age``. The plan
    calls the service, so write its result once before using it.
    """
    extra = [name for name in requests.columns if name not in ("request_id", "url", "requested_at")]
    first = kept.select("url", F.col("fetched_at").alias("requested_at"), F.col("source_request_id").alias("request_id"),
                        F.lit(True).alias("is_kept"), F.col("status").alias("kept_status"), F.col("body").alias("kept_body"))
    rows = requests.where(F.col("url").isNotNull()).withColumn("is_kept", F.lit(False)).unionByName(first, allowMissingColumns=True)
    ordered = rows.select("url", "requested_at", "request_id", "is_kept", "kept_status", "kept_body", *extra).repartition(
        "url").sortWithinPartitions("url", F.desc("is_kept"), "requested_at", "request_id")

    def walk(batches):
        url = good = None
        for batch in batches:
            answers = []
            for row in batch.itertuples(index=False):
                if row.url != url:
                    url, good = row.url, None
                if row.is_kept:
                    good = (row.requested_at, row.request_id, row.kept_status, row.kept_body)
                    continue
                fetched = good is None or row.requested_at - good[0] >= max_age
                reply = (row.requested_at, row.request_id, *fetch(row).values()) if fetched else good
                if fetched:
                    good = reply if reply[2] == GOOD_STATUS else None
                answers.append((row.request_id, url, row.requested_at, fetched, *reply[1:]))
            yield pd.DataFrame(answers, columns=["request_id", "url", "requested_at", "fetched", "source_request_id", "status", "body"]
                               ).astype({"status": "Int32"})

    return ordered.mapInPandas(walk, ANSWER_SCHEMA)


def good_replies(answers: DataFrame, kept: DataFrame) -> DataFrame:
    """Each URL's latest good reply after a run, to be handed to the next one."""
    fetched = answers.where(F.col("fetched") & (F.col("status") == GOOD_STATUS)).select(
        "url", F.col("requested_at").alias("fetched_at"), "source_request_id", "status", "body")
    latest = fetched.unionByName(kept).groupBy("url").agg(F.max_by(
        F.struct("fetched_at", "source_request_id", "status", "body"), F.struct("fetched_at", "source_request_id")).alias("reply"))
    return latest.select("url", "reply.*")
