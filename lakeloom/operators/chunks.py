"""Contiguous, near-equal chunks of each load, numbered without a global window.

A load of ``n`` rows (in ``row_no`` order) is split into ``k = max(1, n // size)``
chunks of consecutive rows whose sizes differ by at most one, larger chunks first
(``126, 125`` for 251 rows with size 100). With ``q, r = divmod(n, k)``, the first
``r`` chunks hold ``q + 1`` rows.

The 0-based position of a row inside its load is computed in blocks: rows are
grouped by ``(load, row_no // block)``; a small per-block count table gives each
block's offset; inside a block a window numbers at most ``block`` rows. No task
ever holds a whole load, however large one load is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SIZE = 100
DEFAULT_BLOCK = 1 << 16


def chunk_of(position: str, n: str, size: int) -> tuple[Column, Column]:
    """``(chunk_no, chunk_rows)`` for the 0-based ``position`` column in a load of ``n`` rows.

    Integer arithmetic only (``div``), exact for any row count.
    """
    k = f"greatest(1L, {n} div {int(size)})"
    q = f"({n} div {k})"
    r = f"({n} - {q} * {k})"
    big = f"({r} * ({q} + 1))"
    chunk = (f"CASE WHEN {position} < {big} THEN {position} div ({q} + 1) "
             f"ELSE {r} + ({position} - {big}) div {q} END")
    rows = f"CASE WHEN ({chunk}) < {r} THEN {q} + 1 ELSE {q} END"
    return F.expr(f"CAST({chunk} AS INT)"), F.expr(f"CAST({rows} AS INT)")


def assign_chunks(rows: DataFrame, key: str = "file_name", order: str = "row_no",
                  size: int = DEFAULT_CHUNK_SIZE, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``chunk_no`` (from 0) and ``chunk_rows`` to every row of every load.

    ``order`` must be unique within a load.
    """
    blocked = rows.withColumn("_block", F.expr(f"{order} div {int(block)}"))
    counts = blocked.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_block_rows"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    offsets = counts.select(
        key, "_block",
        F.coalesce(F.sum("_block_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_block_rows").over(whole).alias("_n"))
    in_block = Window.partitionBy(key, "_block").orderBy(order)
    numbered = blocked.join(offsets, [key, "_block"]).withColumn(
        "_pos", F.col("_offset") + F.row_number().over(in_block) - 1)
    chunk, chunk_rows = chunk_of("_pos", "_n", size)
    return numbered.withColumn("chunk_no", chunk).withColumn("chunk_rows", chunk_rows).drop(
        "_block", "_offset", "_n", "_pos")
