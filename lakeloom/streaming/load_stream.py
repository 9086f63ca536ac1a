"""Load text CSV files as they land, chunk by chunk, surviving stops and restarts.

Landing files hold the rows of load files (``file_name, row_no`` and the text
columns), each load file arriving whole. Every micro-batch runs the same chunked
load as the batch job – one transaction per chunk, one retry, reject files per
load – and writes its per-row outcome under ``outcome/batch_id=<n>`` (replaced on
replay). Exactly-once comes from two records: the stream checkpoint (which files
were taken) and the target's ledger (which chunks committed), so a batch that is
replayed after a crash inserts nothing twice.
"""

from __future__ import annotations

import uuid

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeloom.operators.bulk_load import DbTarget, chunked_load
from lakeloom.streaming.sales_stream import ANY_AGE, finished_runs, mark_finished, one_run_per_batch

LOAD_ROWS_SCHEMA = ("file_name string, row_no bigint, coluna_1 string, coluna_2 string, "
                    "coluna_3 string, cpf string")


def start_load_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      target: DbTarget, clean: Callable[[DataFrame], DataFrame],
                      value_columns: list[str], reject_columns: list[str],
                      available_now: bool = True) -> StreamingQuery:
    """Start the loading stream; ``clean`` turns raw landed rows into the rows sent."""
    rows = spark.readStream.schema(LOAD_ROWS_SCHEMA).option("recursiveFileLookup", "true").option(
        "maxFileAge", ANY_AGE).parquet(landing_dir)

    run = uuid.uuid4().hex

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        result = chunked_load(clean(batch), target, value_columns, f"{out_dir}/work/batch_id={batch_id}/run={run}",
                              reject_columns=reject_columns)
        outcome = result.rows.select("file_name", "row_no", "chunk_no", "loaded")
        outcome.write.parquet(f"{out_dir}/outcome/batch_id={batch_id}/run={run}")
        mark_finished(spark, out_dir, batch_id, run)

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def load_outcome(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-row outcome of every batch loaded so far (one finished run per batch)."""
    outcome = spark.read.schema("file_name string, row_no bigint, chunk_no int, loaded boolean, batch_id bigint, "
                                "run string").parquet(f"{out_dir}/outcome")
    return one_run_per_batch(outcome, finished_runs(spark, out_dir)).drop("batch_id", "run")
