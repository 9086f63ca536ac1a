"""Day-first date parsing and month-first timestamp coercion."""

import datetime

import pytest
from pyspark.sql import functions as F

from lakeloom.functions.dates import coerce_timestamp, date_or_text, parse_date_multi

MARCH_5 = datetime.date(2024, 3, 5)
DATE_CASES = [
    ("2024-03-05", MARCH_5), ("2024-3-5", MARCH_5), ("05/03/2024", MARCH_5), ("5/3/2024", MARCH_5),
    ("2024-03-05 10:11:12", MARCH_5), ("05/03/2024 23:59:59", MARCH_5), ("2024-03-05  1:2:3", MARCH_5),
    ("31/02/2024", None), ("03/25/2024", None), ("05/03/24", None), ("0000-01-01", None), ("abc", None),
    ("2024-03-05T10:11:12", None), ("2024-03-05 10:11:12.5", None), (" 2024-03-05", None),
    ("2024-03-05 ", None), ("2024-03-05 24:00:00", None), ("2024-03-05 10:60:00", None), (None, None),
]


@pytest.fixture(scope="module")
def date_frame(spark):
    return spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")


def test_parse_date_multi(date_frame):
    got = {r["t"]: (r["d"], r["s"]) for r in date_frame.select(
        "t", parse_date_multi(F.col("t")).alias("d"), date_or_text(F.col("t")).alias("s")).collect()}
    for text, expected in DATE_CASES:
        assert got[text][0] == expected, text
        assert got[text][1] == (expected.isoformat() if expected else text), text


TS_CASES = [
    ("2024-03-05", datetime.datetime(2024, 3, 5)),
    ("2024-3-5 1:2:3", datetime.datetime(2024, 3, 5, 1, 2, 3)),
    ("2024-03-05T10:11:12", datetime.datetime(2024, 3, 5, 10, 11, 12)),
    ("05/03/2024", datetime.datetime(2024, 5, 3)),
    ("5/3/2024 23:59:59", datetime.datetime(2024, 5, 3, 23, 59, 59)),
    ("25/03/2024", None), ("2024-02-30", None), (" 2024-03-05", None), ("2024-03-05 10:11", None),
    ("junk", None), (None, None),
]


def test_coerce_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in TS_CASES], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", coerce_timestamp(F.col("t")).alias("ts")).collect()}
    for text, expected in TS_CASES:
        assert got[text] == expected, text
