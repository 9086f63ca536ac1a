"""Exact self-join of texts on the Jaccard similarity of their word shingles.

Similar sets differ in few elements. When the elements are dealt out to more partitions than
can differ, at least one partition holds the same elements in both sets. So each set gets one
signature per partition that it has elements in, and similar sets of one size band share a
signature. Sets that share one are compared in full.

Signatures that very many sets share come from passages repeated across the corpus. A set
with enough other signatures meets all its partners through those, so common signatures are
followed only for sets that consist mostly of common passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm import textwords
from lakeloom.llm.components import connected_components
from lakeloom.session import new_shared_path

SHINGLE_WORDS = 5
PERCENT = 75  # two sets are similar from this share of their union on
# Up to this size each element is a partition of its own; larger bands have
# PARTITION_SHARE partitions per element of their largest set.
SMALL_SET, PARTITION_SHARE = 128, 0.45
COMMON = 32  # a signature of more sets than this is common
BUCKET_BYTES, LEAST_BUCKETS = 24 << 20, 64
BLOCK_SETS = 4096  # sets with a common signature that are compared at once
FILTER_BITS = 1 << 26

ENTRY = np.dtype([("key", "<i8"), ("count", "<u4"), ("need", "<u4"), ("band", "<u4")])


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a short text is one shingle."""
    words = textwords.words_of(texts, textwords.SPACED_WORDS)
    windows = textwords.window_hashes(words.hashes, SHINGLE_WORDS)
    sets = []
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= SHINGLE_WORDS:
            own = np.sort(windows[start:end - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(textwords.window_hashes(words.hashes[start:end], int(end - start))
                        if end > start else np.zeros(0, dtype=np.uint64))
    return sets


def set_key(elements: np.ndarray) -> int:
    """A 64-bit name for a set; equal sets have equal names."""
    total = textwords.mix(elements ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(textwords.mix(np.array([total + np.uint64(len(elements))]))[0].astype(np.int64))


def signatures(elements: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each size band the set belongs to: the band, ``need`` and the signatures.

    A band reaches from over half its size to its size, and takes the smaller sets that can
    still be similar to one of its own. Similar sets share at least ``need`` signatures.
    """
    size = len(elements)
    top = 1 << (size - 1).bit_length()
    for band in (top, 2 * top):
        if band > top and 100 * size < PERCENT * top:
            return
        largest = min(band, 100 * size // PERCENT)
        differing = (100 - PERCENT) * (size + largest) // (100 + PERCENT)
        salt = np.uint64(band * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        if band <= SMALL_SET:
            values = textwords.mix(elements + salt)
        else:
            count = np.uint64(PARTITION_SHARE * band)
            partition = (elements >> np.uint64(32)) * count >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], partition[1:] != partition[:-1]]))
            values = textwords.mix(np.add.reduceat(textwords.mix(elements), first) + partition[first] + salt)
        yield band, max(1, len(values) - differing), values


def _digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and the set's key (null without words) of each document."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in textwords.small_batches(batch):
                sets = shingle_sets(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(own) for own in sets], pa.int64()),
                     pa.array([set_key(own) if len(own) else None for own in sets], pa.int64())],
                    names=["doc_id", "n_shingles", "key"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_shingles long, key long")


def _new_sets(texts: list[bytes | None], seen: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Sets that this task has not met lately; equal ones are met once."""
    if len(seen) > 1_000_000:  # forgetting only repeats work
        seen.clear()
    for own in shingle_sets(texts):
        key = set_key(own) if len(own) else None
        if key is not None and key not in seen:
            seen.add(key)
            yield key, own


def _packed_signatures(documents: DataFrame, buckets: int) -> DataFrame:
    """Signatures by bucket, many to a row: ``entries`` name the sets and count their values."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, texts in textwords.small_batches(batch):
                owners, values = [], []
                for key, own in _new_sets(texts, seen):
                    for band, need, signs in signatures(own):
                        owners.append((key, len(signs), need, band))
                        values.append(signs)
                if not owners:
                    continue
                entries, signs = np.array(owners, dtype=ENTRY), np.concatenate(values)
                owner = np.repeat(np.arange(len(entries)), entries["count"])
                bucket = (signs >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                bucket, owner, signs = bucket[order], owner[order], signs[order]
                cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
                rows = []
                for start, end in zip(cuts[:-1], cuts[1:]):
                    first = np.flatnonzero(np.concatenate([[True], np.diff(owner[start:end]) != 0]))
                    head = entries[owner[start:end][first]]
                    head["count"] = np.diff(np.append(first, end - start))
                    rows.append((int(bucket[start]), head.tobytes(), signs[start:end].tobytes()))
                numbers, heads, packed = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), pa.array(heads, pa.binary()), pa.array(packed, pa.binary())],
                    names=["bucket", "entries", "signatures"])

    return documents.select("doc_id", "text").mapInArrow(pack, "bucket int, entries binary, signatures binary")


GROUPS = ("signature long, band int, common boolean, members array<long>, "
          "need array<long>, shared array<long>, shared_common array<long>, met array<long>")


def _shared_signatures(bucket: pa.Table) -> pa.Table:
    """The sets that share a signature, from one bucket.

    Rare signatures give one row for each different list of sets, common ones rows of up to
    1,000 sets. Further rows, without a signature, tell how many of its signatures each set
    shares with any other, how many of those are common, and how many sets it meets in all.
    """
    entries = np.concatenate([np.frombuffer(value, dtype=ENTRY) for value in bucket["entries"].to_pylist()])
    signs = np.concatenate([np.frombuffer(value, dtype=np.uint64) for value in bucket["signatures"].to_pylist()])
    order = np.argsort(signs)
    ordered = signs[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    signs, owner = ordered[shared], np.repeat(np.arange(len(entries)), entries["count"])[order[shared]]
    keys = entries["key"][owner]
    order = np.lexsort((keys, signs))
    signs, keys, owner = signs[order], keys[order], owner[order]
    once = np.concatenate([[True], (signs[1:] != signs[:-1]) | (keys[1:] != keys[:-1])])[:len(signs)]
    signs, keys, owner = signs[once], keys[once], owner[once]
    cuts = np.flatnonzero(np.concatenate([[True], signs[1:] != signs[:-1], [True]])) if len(signs) else np.zeros(1, int)
    sizes = np.repeat(np.diff(cuts), np.diff(cuts))
    bands = entries["band"][owner].astype(np.int64)
    rows, known = [], set()
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end - start == 1:
            continue
        sign, band, common = int(signs[start].astype(np.int64)), int(bands[start]), bool(end - start > COMMON)
        if not common:
            members = keys[start:end].tobytes()
            if (band, members) in known:
                continue
            known.add((band, members))
        rows.extend((sign, band, common, keys[at:min(at + 1000, end)], None, None, None, None) for at in range(start, end, 1000))
    order = np.lexsort((keys, bands))
    order = order[sizes[order] > 1]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(bands[order]) != 0)])) if len(order) else order
    many = np.concatenate([[0], np.cumsum(sizes[order] > COMMON)])
    met = np.concatenate([[0], np.cumsum(sizes[order])])
    for at in range(0, len(first), 1000):
        for band in np.unique(bands[order[first[at:at + 1000]]]):
            part = first[at:at + 1000][bands[order[first[at:at + 1000]]] == band]
            ends = np.append(first, len(order))[np.searchsorted(first, part) + 1]
            rows.append((None, int(band), None, keys[order[part]], entries["need"][owner[order[part]]].astype(np.int64),
                         ends - part, many[ends] - many[part], met[ends] - met[part]))
    columns = list(zip(*rows)) or [[]] * 8
    lists = pa.list_(pa.int64())
    kinds = (pa.int64(), pa.int32(), pa.bool_(), *[lists] * 5)
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                    names=["signature", "band", "common", "members", "need", "shared", "shared_common", "met"])


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (8 MB) that is set for every key; few others pass it."""
    bit = F.pmod("key", F.lit(FILTER_BITS)) + 1
    parts = keys.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit")).groupBy(
        "part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in parts:
        part = np.frombuffer(row.bits, dtype=np.uint8)
        bitmap[(row.part - 1) * len(part):row.part * len(part)] = part
    return bitmap


def _elements(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and ``elements`` of the named sets, computed anew from the texts."""
    shared = documents.sparkSession.sparkContext.broadcast(_key_filter(keys))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, texts in textwords.small_batches(batch):
                found = [(key, own.tobytes()) for key, own in _new_sets(texts, seen)
                         if shared.value[key % FILTER_BITS >> 3] >> (key % FILTER_BITS & 7) & 1]
                if found:
                    names, sets = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.binary())],
                                                     names=["key", "elements"])

    found = documents.select("doc_id", "text").mapInArrow(pick, "key long, elements binary")
    return found.join(keys, "key", "left_semi").groupBy("key").agg(F.first("elements").alias("elements"))


def _similar(first: pd.Series, second: pd.Series) -> pd.Series:
    """Whether two packed sets reach the similarity, in whole numbers."""
    def judge(one: bytes, two: bytes) -> bool:
        both = np.sort(np.concatenate([np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)]))
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= PERCENT * (len(both) - common)

    return pd.Series([judge(one, two) for one, two in zip(first, second)], dtype=bool)


def _linked(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar."""
    def side(name: str) -> DataFrame:
        return elements.select(F.col("key").alias(name), F.col("elements").alias(f"{name}_set"))

    # A size ratio below the limit rules a pair out before it is compared.
    sizes = F.octet_length("a_set"), F.octet_length("b_set")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes))
            .where(F.pandas_udf(_similar, "boolean")("a_set", "b_set")).select("a", "b"))


def _sketch(elements: pd.Series, bands: pd.Series) -> pd.Series:
    """Parities of a set's elements by hash, 4 bits for each element that the band allows.

    Two sets differ in at least as many elements as their sketches differ in bits.
    """
    def parities(own: bytes, band: int) -> bytes:
        bits = np.bincount((np.frombuffer(own, np.uint64) & np.uint64(max(64, 4 * band) - 1)).astype(np.int64),
                           minlength=max(64, 4 * band))
        return np.packbits(bits & 1).tobytes()

    return pd.Series([parities(own, band) for own, band in zip(elements, bands)], dtype=object)


def _close_in_block(block: pa.Table) -> pa.Table:
    """Pairs of one block that aren't joined yet and whose sketches allow them to be similar."""
    sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), dtype=np.uint64).reshape(block.num_rows, -1)
    member, component, size, side = (block[name].to_numpy() for name in ("member", "component", "n_elements", "side"))
    firsts, seconds = [], []
    for row in np.flatnonzero(side < 2):
        facing = side == 2 if side[row] == 1 else member > member[row]
        others = np.flatnonzero(facing & (component != component[row]))
        differing = np.bitwise_count(sketches[others] ^ sketches[row]).sum(axis=1, dtype=np.int64)
        near = others[(100 + PERCENT) * differing <= (100 - PERCENT) * (size[others] + size[row])]
        firsts.append(np.minimum(member[near], member[row]))
        seconds.append(np.maximum(member[near], member[row]))
    return pa.table([pa.array(np.concatenate(side or [np.zeros(0, np.int64)]), pa.int64())
                     for side in (firsts, seconds)], names=["a", "b"])


def _close_pairs(apart: DataFrame, elements: DataFrame) -> DataFrame:
    """Pairs that share a common signature and may be similar, judged by their sketches.

    The sets of one signature are compared in blocks of bounded size, each a task's work.
    """
    sketch = F.pandas_udf(_sketch, "binary")
    sketches = apart.select(F.col("member").alias("key"), "band").distinct().join(elements, "key").select(
        F.col("key").alias("member"), "band", sketch("elements", "band").alias("sketch"),
        (F.octet_length("elements") / 8).cast("long").alias("n_elements"))
    tiles = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("member"), tiles).cast("int")
    placed = apart.select("signature", "band", "member", "component", tiles.alias("tiles"), own.alias("tile"))
    spread = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")).select(
        "signature", "band", "member", "component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        F.when(F.col("tile") == F.col("other"), F.lit(0)).when(F.col("tile") < F.col("other"), 1).otherwise(2).alias("side"))
    return spread.join(sketches, ["member", "band"]).groupBy("signature", "low", "high").applyInArrow(
        _close_in_block, "a long, b long").distinct()


def _pairs(first: Column, second: Column) -> Column:
    return F.struct(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))


def similar_components(documents: DataFrame) -> DataFrame:
    """Groups of documents linked by near-equal texts.

    Words lie between white space and are compared without regard to ASCII case. Two
    documents link when their sets of 5-word shingles have 75 % of their union in common.
    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable by links. A text of fewer words is one
    shingle; a null text, or one without words, links with nothing. Repeated rows link with
    each other. Other columns are ignored.
    """
    spark = documents.sparkSession

    def stored(rows: DataFrame, label: str) -> DataFrame:
        path = new_shared_path(spark, label)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    digests = stored(_digests(documents), "set-digests")
    total = digests.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(LEAST_BUCKETS, -(-total * 8 // BUCKET_BYTES))
    groups = stored(_packed_signatures(documents, buckets).groupBy("bucket").applyInArrow(_shared_signatures, GROUPS),
                    "shared-signatures")

    # A set shares ``need`` signatures with each partner, so one that shares fewer with all
    # others together has none. One whose rare signatures could all differ from a partner's
    # follows the common ones too.
    tallies = groups.where("signature is null").select("band", F.explode(F.arrays_zip(
        F.col("members").alias("member"), "need", "shared", "shared_common", "met")).alias("own")).select("band", "own.*")
    hopeful = stored(tallies.groupBy("member", "band").agg(
        F.first("need").alias("need"), F.sum("shared").alias("shared"), F.sum("shared_common").alias("shared_common"),
        F.sum("met").alias("met")).where("shared >= need").select("member", "band", "met", (F.col("shared_common") >= F.col("need")).alias("dependent")),
        "hopeful")
    rare = groups.where("not common").select("band", "members").distinct().select(
        F.xxhash64("band", "members").alias("signature"), "band", F.lit(False).alias("common"), F.explode("members").alias("member"))
    common = groups.where("common").select("signature", "band", "common", F.explode("members").alias("member"))
    meetings = stored(rare.join(hopeful, ["member", "band"]).unionByName(
        common.join(hopeful.where("dependent"), ["member", "band"])).select(
            "signature", "band", "common", "member", "met"), "meetings")

    # First each set against the one in its company that meets most others: the text that
    # a group of near copies was made from. This joins most groups.
    leaders = meetings.groupBy("signature").agg(F.max(F.struct("met", "member")).alias("leader"), F.count("*").alias("size"))
    leaders = leaders.where("size > 1").select("signature", F.col("leader.member").alias("leader"))
    pairs = stored(meetings.join(leaders, "signature").where("member != leader").select(
        _pairs(F.col("member"), F.col("leader")).alias("pair")).distinct().select("pair.*"), "leader-pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    elements = stored(_elements(documents, named), "elements")
    links = stored(_linked(pairs, elements), "links")
    components = connected_components(links)

    # Then all that meet but are not joined yet.
    placed = meetings.join(components.withColumnRenamed("node", "member"), "member", "left").select(
        "signature", "band", "common", "member", F.coalesce("component", "member").alias("component"))
    split = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.count("*").alias("size")).where("low < high").select("signature", "size")
    apart = stored(placed.join(split, "signature"), "open-meetings")
    few = apart.where("not common")
    other = few.select("signature", F.col("member").alias("b"), F.col("component").alias("b_component"))
    rest = few.withColumnRenamed("member", "a").join(other, "signature").where(
        "a < b and component != b_component").select("a", "b")
    rest = rest.unionByName(_close_pairs(apart.where("common"), elements)).distinct().join(pairs, ["a", "b"], "left_anti")
    more = _linked(rest, elements)
    components = connected_components(links.unionByName(more))

    # Keys give way to doc_ids: a class of equal sets stands for all its documents.
    classes = digests.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("doc_id").alias("least"))
    classes = classes.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(smallest, "component").select("key", "component_id")
    return digests.join(classes, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one of each group of near-equal texts, the one with the smallest id.

    Of repeated rows with that id, all stay. Documents without words stay, and so do those
    without a doc_id, which are compared with nothing.
    """
    known = documents.where("doc_id is not null")
    kept = similar_components(known).where("doc_id = component_id").select("doc_id").distinct()
    return known.join(kept, "doc_id", "left_semi").select(documents.columns).unionByName(documents.where("doc_id is null"))
