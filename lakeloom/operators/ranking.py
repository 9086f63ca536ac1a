"""Distributed ordering helpers.

A rank over a whole table ("position 1 is the best product") is usually written as
``row_number()`` over a window without ``PARTITION BY``, which moves every row into
one task. :func:`with_position` gives the same numbers while the work stays spread
out: range-partition by the order, number rows inside each partition, and add the
row counts of all earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.session import shared_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order`` (which must be a total order).

    The ordered rows are checkpointed and their per-partition counts are taken
    (one small row per partition, bounded by the partition count, brought to the
    driver); each row's position is then its index inside its partition plus the
    sizes of the partitions before it. Range bounds and row order are
    deterministic, so a recomputed partition gets the same numbers.
    """
    shared_dir(df.sparkSession)  # names the folder that checkpoint() writes to
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()).checkpoint()
    sizes = sorted((r["_part"], r["_n"], r["_first"]) for r in tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")).collect())
    if not sizes:
        return tagged.drop("_part", "_row").withColumn(name, F.lit(None).cast("int"))
    base, seen = [], 0
    for part, n, first in sizes:
        base += [F.lit(part), F.lit(seen - first + 1)]
        seen += n
    shift = F.element_at(F.create_map(*base), F.col("_part"))
    return tagged.withColumn(name, (F.col("_row") + shift).cast("int")).drop("_part", "_row")
