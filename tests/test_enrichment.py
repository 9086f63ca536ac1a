"""Enrichment fetches each distinct URL once and attaches replies to every request."""

import os
import sys

from pyspark import cloudpickle
from lakeloom.operators.enrichment import enrich, recorded_transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_fetch_factory(log_dir):
    def fetch(url):
        # Replies are made up for the test; each call is logged to count fetches.
        with open(os.path.join(log_dir, str(abs(hash(url)))), "a") as fh:
            fh.write("x")
        if "boom" in url:
            return {"url": url, "status": None, "body": None, "error": "TimeoutError: made-up timeout"}
        if "missing" in url:
            return {"url": url, "status": 404, "body": '{"error": "No lyrics found"}', "error": None}
        return {"url": url, "status": 200, "body": '{"lyrics": "la la"}', "error": None}
    return fetch


def test_recorded_replies_use_latest_attempt(spark):
    recorded = spark.createDataFrame(
        [("u1", 1, 503, "Service Unavailable", None), ("u1", 2, 200, "ok", None), ("u1", 2, 200, "ok", None),
         ("u2", 1, None, None, "timeout")], "url string, attempt int, status int, body string, error string")
    requests = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3")], "request_id bigint, url string")
    out = {r["request_id"]: (r["status"], r["body"], r["error"])
           for r in enrich(requests, recorded_transport(recorded)).collect()}
    assert out == {1: (200, "ok", None), 2: (None, None, "timeout"), 3: (None, None, None)}


def test_failed_fetch_is_tried_again(spark, scratch):
    from lakeloom.operators.enrichment import retrying
    calls = []

    def flaky(url):
        # Made-up replies: the first call fails with a server error, the second works.
        calls.append(url)
        if len(calls) == 1:
            return {"url": url, "status": 503, "body": "Service Unavailable", "error": None}
        return {"url": url, "status": 200, "body": "ok", "error": None}

    assert retrying(flaky, 1)("u")["status"] == 200 and len(calls) == 2
    calls.clear()
    assert retrying(flaky, 0)("u")["status"] == 503 and len(calls) == 1
