"""Streams over a landing folder: restarts count every file once and match the batch jobs."""

import glob
import os
import time
import sqlite3

from pyspark.sql import functions as F

from lakeloom.operators.bulk_load import sqlite_target
from lakeloom.plans.load_jobs import LOAD_COLUMNS, cleaned_text_rows
from lakeloom.streaming.load_stream import load_outcome, start_load_stream


def land(df, folder):
    df.withColumn("landed", F.col("file_name")).repartition("landed").write.mode("append") \
        .partitionBy("landed").parquet(folder)


def test_load_stream_loads_each_file_once(spark, scratch):
    schema = "file_name string, row_no bigint, coluna_1 string, coluna_2 string, coluna_3 string, cpf string"
    a = spark.createDataFrame([("a.csv", i, "2024-01-02", "x", str(i), "1") for i in range(1, 151)], schema)
    b = spark.createDataFrame([("b.csv", i, "junk", "x", str(i), "1") for i in range(1, 51)], schema)
    target = sqlite_target(f"{scratch}/t.db")
    for wave in (a, b):
        land(wave, f"{scratch}/landing")
        start_load_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt", target,
                          cleaned_text_rows, ["coluna_1", "coluna_2", "coluna_3"], LOAD_COLUMNS).awaitTermination()
    # A restart with nothing new must not load anything again.
    start_load_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt", target,
                      cleaned_text_rows, ["coluna_1", "coluna_2", "coluna_3"], LOAD_COLUMNS).awaitTermination()
    outcome = load_outcome(spark, f"{scratch}/out")
    assert outcome.count() == 200
    assert {r["file_name"]: r["n"] for r in outcome.where("loaded").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n")).collect()} == {"a.csv": 150}
    con = sqlite3.connect(f"{scratch}/t.db")
    assert con.execute("SELECT count(*) FROM TBL_EXEMPLO").fetchone()[0] == 150
    con.close()
