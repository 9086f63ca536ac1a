"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (two long columns, ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node that can be reached. Each pass ties
    every node's neighbours to the smallest one, so the number of passes grows with the
    logarithm of the longest chain. Self-links and repeated links change nothing; rows with a
    null are ignored. Passes are cut off by checkpoints in the shared folder.
    """
    shared_dir(links.sparkSession)  # names the folder that checkpoint() writes to
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a") > F.col("b")).distinct().checkpoint()
    nodes = edges
    before = None
    while True:
        # Larger neighbours move to the node's smallest neighbour ...
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # ... then smaller neighbours, and the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.*").where("a > b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))
