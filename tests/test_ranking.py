"""Distributed positions equal a single-task ranking, whatever the partitioning."""

import random

from pyspark.sql import functions as F

from lakeloom.operators.ranking import with_position


def test_positions_match_sorted_order(spark):
    random.seed(7)
    data = [(f"k{i:04d}", random.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(data, "key string, value int").repartition(13)
    got = {r["key"]: r["position"] for r in
           with_position(df, [F.col("value").desc(), F.col("key").asc()]).collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(data, key=lambda kv: (-kv[1], kv[0])))}
    assert got == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "key string, value int")
    assert with_position(df, [F.col("key")]).count() == 0
