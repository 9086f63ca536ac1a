"""Enrich tables with replies of web services, fetching each distinct URL once.

A *transport* turns a DataFrame of distinct URLs into replies
``(url, status, body, error)``: ``status`` is null when no reply came (``error``
then holds the transport failure). Two transports are provided:

* :func:`recorded_transport` – replies already captured in a table (one row per
  attempt); the reply of a URL is its latest attempt;
* :func:`live_transport` – an HTTP GET per URL on the executors through
  ``mapInPandas``, with a timeout; the replies are written to the shared folder
  once so that no URL is requested again when the plan is recomputed.

:func:`enrich` then attaches the reply to every request row by URL: an ordinary
left join, so adaptive execution can broadcast small reply sets and split URLs
that many requests share.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = "url string, status int, body string, error string"


def latest_replies(recorded: DataFrame) -> DataFrame:
    """One reply per URL: its highest attempt (repeated identical rows collapse)."""
    best = recorded.groupBy("url").agg(
        F.max_by(F.struct("status", "body", "error"), F.col("attempt")).alias("r"))
    return best.select("url", F.col("r.status").alias("status"), F.col("r.body").alias("body"),
                       F.col("r.error").alias("error"))


def recorded_transport(recorded: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answer URLs from a table of recorded replies."""
    def transport(urls: DataFrame) -> DataFrame:
        return latest_replies(recorded.join(urls, "url", "left_semi"))
    return transport


def http_get(url: str, timeout: float = 30.0) -> dict:
    """GET one URL; never raises. Returns the reply fields."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return {"url": url, "status": resp.status,
                    "body": resp.read().decode("utf-8", errors="replace"), "error": None}
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return {"url": url, "status": exc.code, "body": body, "error": None}
    except Exception as exc:
        return {"url": url, "status": None, "body": None, "error": f"{type(exc).__name__}: {exc}"}


def retrying(fetch: Callable[[str], dict], retries: int) -> Callable[[str], dict]:
    """Fetch again, up to ``retries`` times, after no reply or a 5xx status; keep the last reply."""
    def call(url: str) -> dict:
        reply = fetch(url)
        for _ in range(retries):
            status = reply.get("status")
            if status is not None and status < 500:
                break
            reply = fetch(url)
        return reply
    return call


def live_transport(work_path: str, fetch: Callable[[str], dict] = http_get,
                   partitions: int | None = None, threads: int = 8,
                   retries: int = 1) -> Callable[[DataFrame], DataFrame]:
    """Fetch URLs on the executors, writing the replies once.

    ``partitions`` tasks run in parallel and each keeps ``threads`` requests in
    flight (the calls wait on the network, not the CPU). A URL that gets no reply
    or a server error is tried again up to ``retries`` times.
    """
    attempt = retrying(fetch, retries)

    def fetch_batch(batches):
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                replies = list(pool.map(attempt, pdf["url"]))
                yield pd.DataFrame(replies, columns=["url", "status", "body", "error"]).astype({"status": "Int32"})

    def transport(urls: DataFrame) -> DataFrame:
        spread = urls.repartition(partitions, "url") if partitions else urls
        replies = spread.mapInPandas(fetch_batch, REPLY_SCHEMA)
        replies.write.mode("errorifexists").parquet(work_path)
        return urls.sparkSession.read.parquet(work_path)
    return transport


def enrich(requests: DataFrame, transport: Callable[[DataFrame], DataFrame], url: str = "url") -> DataFrame:
    """Attach ``status``, ``body`` and ``error`` of each request's URL (null URL: all null)."""
    urls = requests.where(F.col(url).isNotNull()).select(F.col(url).alias("url")).distinct()
    replies = transport(urls).withColumnRenamed("url", url)
    return requests.join(replies, url, "left")
