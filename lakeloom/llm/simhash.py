"""Near duplicates by SimHash fingerprints of 64 bits.

Texts whose fingerprints differ in at most two bits are linked. A fingerprint is cut into four
blocks of 16 bits, so two linked ones agree in at least two blocks: fingerprints are joined on
every pair of blocks and then compared bit by bit. Equal fingerprints are compared once,
however many texts share them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm import textwords
from lakeloom.llm.components import connected_components
from lakeloom.session import new_shared_path

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 2  # linked fingerprints differ in at most this many bits
BLOCK_BITS = 16
PIECE_BYTES = 1 << 20
# Buckets with more fingerprints than this are compared through midpoints instead of pairs.
PAIRED_BUCKET = 64
# A fingerprint is frequent when it holds over this share of the rows, so few of them can be.
FREQUENT_SHARE = 1000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``size`` words, repeats included, for one piece of text at a time.

    A text of fewer words is one run; a text without words gives nothing.
    """
    at, carried, complete = 0, [], False
    while at < len(text):
        space = _SPACE.search(text, at + PIECE_BYTES)
        end = space.start() if space else len(text)
        words = carried + text[at:end].lower().split()
        at = end
        carried = words[max(0, len(words) - size + 1):]
        if len(words) >= size:
            complete = True
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.concatenate([[0], ends[:-size]]).tolist()
            yield np.array([xxhash.xxh64_intdigest(joined[start:stop], HASH_SEED)
                            for start, stop in zip(starts, (ends[size - 1:] - 1).tolist())], np.uint64)
    if carried and not complete:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), HASH_SEED)], np.uint64)


def fingerprint(text: bytes | None) -> int:
    """The 64-bit fingerprint of a text: each bit as in most of its shingle hashes."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text or b""):
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in textwords.small_batches(batch):
                values = np.array([fingerprint(text) for text in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values)], names=["doc_id", "fingerprint"])

    schema = documents.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def close_pairs(kinds: DataFrame, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that differ in at most two bits.

    Every close pair is joined by links, not always by one of its own: a large bucket links the
    members around each midpoint to one of them, which takes no more rows than 33 a member.
    """
    masks = [((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * i) for i in range(64 // BLOCK_BITS)]
    shared = [first | second for first, second in combinations(masks, len(masks) - MOST_BITS)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in shared]
    keyed = kinds.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed))).alias("blocks", "value"))
    large = keyed.groupBy("blocks", "value").count().where(F.col("count") > paired_bucket).drop("count")

    small = keyed.join(large, ["blocks", "value"], "left_anti")
    other = small.withColumnRenamed("fingerprint", "b")
    pairs = small.withColumnRenamed("fingerprint", "a").join(other, ["blocks", "value"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)).select("a", "b")

    # Two fingerprints are close exactly when both are within one bit of a common midpoint.
    free = [[bit for bit in range(64) if not mask >> bit & 1] for mask in shared]
    flips = F.array(*(F.array(F.lit(0).cast("long"), *(F.expr(f"shiftleft(1L, {bit})") for bit in bits))
                      for bits in free))
    around = keyed.join(large, ["blocks", "value"], "left_semi").select(
        "fingerprint", "blocks", F.explode(flips[F.col("blocks")]).alias("flip")).select(
        "fingerprint", "blocks", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint"))
    least = around.groupBy("blocks", "midpoint").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n"))
    stars = around.join(least.where(F.col("n") > 1), ["blocks", "midpoint"]).where(
        (F.col("a") < F.col("fingerprint")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint"))) <= MOST_BITS)
    ).select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(stars)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The fingerprint of every document and the group of documents that its links reach.

    Returns ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest ``doc_id``
    of the group. Null and empty texts have the fingerprint 0 and are linked like any other;
    repeated rows stay, each with its group; a group of rows without a ``doc_id`` has no
    ``component_id``. Other columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    path = new_shared_path(spark, "fingerprints")
    fingerprints(documents).write.parquet(path)
    marked = spark.read.parquet(path)
    kinds_path = new_shared_path(spark, "fingerprint-kinds")
    marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).write.parquet(kinds_path)
    kinds = spark.read.parquet(kinds_path)

    linked = connected_components(close_pairs(kinds)).withColumnRenamed("node", "fingerprint")
    grouped = kinds.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named_path = new_shared_path(spark, "fingerprint-groups")
    grouped.join(least, "component").select("fingerprint", "n", "component_id").write.parquet(named_path)
    named = spark.read.parquet(named_path)

    # Frequent fingerprints are fewer than FREQUENT_SHARE, so their names fit in every task.
    rows = kinds.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT_SHARE > rows
    often = F.broadcast(named.where(frequent).drop("n"))
    return marked.join(often, "fingerprint").unionByName(
        marked.join(often, "fingerprint", "left_anti").join(named.where(~frequent).drop("n"), "fingerprint")).select(
        "doc_id", "fingerprint", "component_id")
