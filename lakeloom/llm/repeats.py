"""Removal of long passages that occur earlier in the corpus, byte for byte.

Every 100-byte string has an anchor: the 40 bytes in it with the smallest hash. Equal
strings have equal anchors, so only text around anchors that occur more than once can repeat.
That text is gathered by anchor in buckets of bounded size; there, all its 100-byte strings
are ordered, and every one but the earliest of its kind marks the bytes that it covers.
The strings around very common anchors are dealt by their own hashes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm import textwords
from lakeloom.session import new_shared_path

MATCH_BYTES, ANCHOR_BYTES = 100, 40
SLICE_WINDOWS = 1 << 18
BATCH_BYTES = 2 << 20
ANCHOR_BUCKET, TEXT_BUCKET = 1 << 19, 3 << 20  # anchors, and bytes of text, in a bucket
LEAST_BUCKETS = 64
# An anchor is common if more entries than this name it, of which a batch makes two at most.
# The limit grows with the corpus, so that no more than MOST_COMMON anchors can be common.
COMMON_ENTRIES, MOST_COMMON = 256, 1 << 20

_RNG = np.random.default_rng(20240917)
_BASE = int(_RNG.integers(1 << 62)) * 2 + 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = _RNG.integers(1, 1 << 63, size=256).astype(np.uint64)
NO_DOCUMENT = -(1 << 63)
PLACE = np.dtype([("doc", "<i8"), ("start", "<i8"), ("length", "<i8")])


class Hasher:
    """Hashes of the strings of one length at given places of a text."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.zeros(0, dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            size = max(len(data) + 1, SLICE_WINDOWS + MATCH_BYTES)
            self.powers, self.inverses = textwords.powers_of(_BASE, size), textwords.powers_of(_INVERSE, size)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * self.powers[:len(data)], out=sums[1:])
        return sums

    def all_of(self, data: np.ndarray, size: int) -> np.ndarray:
        sums = self.sums(data)
        return textwords.mix((sums[size:] - sums[:-size]) * self.inverses[:len(sums) - size])

    def at(self, data: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        sums = self.sums(data)
        return textwords.mix((sums[places + size] - sums[places]) * self.inverses[places])


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def anchored_runs(text: bytes, hasher: Hasher, count_anchors: bool = False) -> tuple[np.ndarray, ...]:
    """Runs of 100-byte strings with one anchor: its hash, the first start, and their number.

    Text like ``ab ab ab`` holds the anchor of one run several times, and so may repeat
    itself within the run; ``count_anchors`` adds how often the anchor stands in each run.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    count, more = len(data) - MATCH_BYTES + 1, MATCH_BYTES - ANCHOR_BYTES
    runs = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * (2 + count_anchors))]
    for at in range(0, count, SLICE_WINDOWS):
        hashes = hasher.all_of(data[at:min(count, at + SLICE_WINDOWS) + MATCH_BYTES - 1], ANCHOR_BYTES)
        least = _least_of(hashes, more + 1)
        cuts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1], [True]]))
        starts, sizes = cuts[:-1], np.diff(cuts)
        run = (least[starts], starts + at, sizes)
        if count_anchors:
            reach = sizes + more
            first = np.cumsum(reach) - reach
            places = np.arange(reach.sum()) + np.repeat(starts - first, reach)
            run += (np.add.reduceat((hashes[places] == np.repeat(run[0], reach)).astype(np.int64), first),)
        runs.append(run)
    return tuple(np.concatenate(column) for column in zip(*runs))


def _bucket_of(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each anchor; their hashes are small, being the least of many, so they are mixed again."""
    return ((textwords.mix(anchors) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _settled(number: int, buckets: int) -> int:
    """One of the buckets for rows that need no comparison any more."""
    return -1 - number % buckets


def _anchors_by_bucket(documents: DataFrame, buckets: int) -> DataFrame:
    """Anchors of all texts, many to a row, each with its document.

    Anchors that one batch of texts holds several times are settled at once: they go, with
    their documents, to buckets below zero, and the proper bucket only hears that they repeat.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for part, texts in textwords.small_batches(batch, limit=BATCH_BYTES):
                found = []
                for text in texts:
                    anchors, _, _, times = anchored_runs(text, hasher, count_anchors=True)
                    found.append(np.repeat(anchors, np.minimum(times, 2)))
                docs = np.repeat(part.column(0).to_numpy(zero_copy_only=False), [len(own) for own in found])
                anchors = np.concatenate(found)
                order = np.argsort(anchors, kind="stable")
                anchors, docs = anchors[order], docs[order]
                first = np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(anchors)]
                many = ~first | np.concatenate([~first[1:], [False]])[:len(anchors)]
                rows = []
                if many.any():
                    rows.append((_settled(int(docs[0]), buckets), docs[many].tobytes(), anchors[many].tobytes()))
                docs = np.where(many, np.int64(NO_DOCUMENT), docs)[first]
                known, anchors = many[first], anchors[first]
                place = _bucket_of(anchors, buckets)
                order = np.argsort(place, kind="stable")
                place, docs, anchors, known = place[order], docs[order], anchors[order], known[order]
                cuts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]])) if len(place) else [0]
                for start, end in zip(cuts[:-1], cuts[1:]):
                    # A known anchor stands there twice, so that it counts as repeated.
                    twice = np.repeat(np.arange(start, end), 1 + known[start:end])
                    rows.append((int(place[start]), docs[twice].tobytes(), anchors[twice].tobytes()))
                if rows:
                    numbers, owners, values = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(owners, pa.binary()),
                                                      pa.array(values, pa.binary())], names=["bucket", "docs", "anchors"])

    return documents.mapInArrow(collect, "bucket int, docs binary, anchors binary")


def _by_document(docs: np.ndarray, anchors: np.ndarray) -> pa.Table:
    order = np.argsort(docs, kind="stable")
    docs, anchors = docs[order], anchors[order]
    cuts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1], [True]])) if len(docs) else np.zeros(1, int)
    return pa.table([pa.array(docs[cuts[:-1]], pa.int64()), pa.array(
        [anchors[start:end].tobytes() for start, end in zip(cuts[:-1], cuts[1:])], pa.binary())], names=["doc_id", "anchors"])


def _repeated_anchors(bucket: pa.Table, common_entries: int) -> pa.Table:
    """By document, its anchors that the corpus holds more than once; common ones also under ``NO_DOCUMENT``."""
    docs, anchors = (np.concatenate([np.frombuffer(value, dtype=kind) for value in bucket[name].to_pylist()])
                     for name, kind in (("docs", np.int64), ("anchors", np.uint64)))
    if bucket["bucket"][0].as_py() < 0:
        return _by_document(docs, anchors)
    order = np.argsort(anchors)
    docs, anchors = docs[order], anchors[order]
    same = anchors[1:] == anchors[:-1]
    shared = (np.concatenate([same, [False]]) | np.concatenate([[False], same])) & (docs != NO_DOCUMENT)
    cuts = np.flatnonzero(np.concatenate([[True], ~same, [True]]))
    common = anchors[cuts[:-1]][np.diff(cuts) > common_entries]
    return _by_document(np.concatenate([docs[shared], np.full(len(common), NO_DOCUMENT)]),
                        np.concatenate([anchors[shared], common]))


def _earliest_strings(strings: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of the earliest string of each kind, and the places that the others cover.

    ``strings`` has runs of strings: document, first start and hashes.
    """
    sizes = np.array([len(hashes) for _, _, hashes in strings])
    hashes = np.concatenate([hashes for _, _, hashes in strings])
    places = np.zeros(len(hashes), dtype=PLACE)
    places["doc"] = np.repeat(np.array([doc for doc, _, _ in strings], dtype=np.int64), sizes)
    places["start"] = np.concatenate([np.arange(start, start + len(own)) for _, start, own in strings])
    places["length"] = MATCH_BYTES
    order = np.lexsort((places["start"], places["doc"], hashes))
    hashes, places = hashes[order], places[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    first = places[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.unique(places[places != first])
    starts = np.flatnonzero(np.concatenate([[True], (later["doc"][1:] != later["doc"][:-1])
                                            | (later["start"][1:] != later["start"][:-1] + 1)])[:len(later)])
    covered = later[starts]
    covered["length"] += np.diff(np.append(starts, len(later))) - 1
    return hashes[new], places[new], covered


def _texts_by_bucket(marked: DataFrame, buckets: int, common: Broadcast) -> DataFrame:
    """The text around repeated anchors, by bucket; ``places`` says where each piece stood.

    Of pieces that one batch holds several times, the earliest goes on; of the others only
    the place is kept, as all of their strings repeat. Around the ``common`` anchors the same
    is done string by string: their hashes go on, to buckets from ``buckets`` on.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for part, texts in textwords.small_batches(batch, limit=BATCH_BYTES):
                pieces: dict[bytes, tuple[int, int]] = {}
                places: dict[bytes, int] = {}
                copies, strings = [], []
                for doc, text, wanted in zip(part.column(0).to_pylist(), texts, part.column(2).to_pylist()):
                    anchors, starts, sizes = anchored_runs(text, hasher)
                    chosen = np.isin(anchors, np.frombuffer(b"".join(wanted), dtype=np.uint64))
                    if len(common.value):
                        often = chosen & np.isin(anchors, common.value)
                        data = np.frombuffer(text, dtype=np.uint8)
                        strings.extend((doc, start, hasher.all_of(data[start:start + size + MATCH_BYTES - 1], MATCH_BYTES))
                                       for start, size in zip(starts[often].tolist(), sizes[often].tolist()))
                        chosen &= ~often
                    where = _bucket_of(anchors[chosen], buckets)
                    for bucket, start, size in zip(where.tolist(), starts[chosen].tolist(), sizes[chosen].tolist()):
                        piece = text[start:start + size + MATCH_BYTES - 1]
                        place = (doc, start)
                        if (before := pieces.get(piece)) is not None and before != place:
                            place, later = min(before, place), max(before, place)
                            copies.append((*later, len(piece)))
                        pieces[piece], places[piece] = place, bucket
                rows: dict[int, list] = {}
                for piece, place in pieces.items():
                    rows.setdefault(places[piece], []).append(((*place, len(piece)), piece))
                columns = [(bucket, np.array([place for place, _ in own], dtype=PLACE).tobytes(), b"".join(piece for _, piece in own))
                           for bucket, own in rows.items()]
                if strings:
                    hashes, earliest, covered = _earliest_strings(strings)
                    copies.extend(covered.tolist())
                    where = _bucket_of(hashes, buckets)
                    order = np.argsort(where, kind="stable")
                    cuts = np.flatnonzero(np.concatenate([[True], np.diff(where[order]) != 0, [True]]))
                    columns.extend((buckets + int(where[own[0]]), earliest[own].tobytes(), hashes[own].tobytes())
                                   for own in (order[start:end] for start, end in zip(cuts[:-1], cuts[1:])))
                if copies:
                    columns.append((_settled(copies[0][0], buckets), np.array(copies, dtype=PLACE).tobytes(), None))
                if columns:
                    numbers, heads, packed = zip(*columns)
                    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(heads, pa.binary()),
                                                      pa.array(packed, pa.binary())], names=["bucket", "places", "texts"])

    return marked.mapInArrow(collect, "bucket int, places binary, texts binary")


def _merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Spans joined where they touch: by document, first and end byte of each in turn."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    reached, at = [], 0
    cuts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1], [True]])) if len(docs) else np.zeros(1, int)
    for at, to in zip(cuts[:-1], cuts[1:]):
        far = np.maximum.accumulate(ends[at:to])
        new = np.flatnonzero(np.concatenate([[True], starts[at + 1:to] > far[:-1]]))
        reached.append(np.stack([starts[at:to][new], far[np.append(new[1:], to - at) - 1]], axis=1).ravel())
    return pa.table([pa.array(docs[cuts[:-1]], pa.int64()), pa.array(reached, pa.list_(pa.int64()))], names=["doc_id", "spans"])


def _string_hashes(raw: bytes, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of all 100-byte strings inside the pieces, piece by piece."""
    hasher, found = Hasher(), [np.zeros(0, np.uint64)]
    parts = (np.cumsum(lengths) // SLICE_WINDOWS).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]])) if len(parts) else [0]
    for first, last in zip(cuts[:-1], cuts[1:]):
        own, sizes = lengths[first:last], lengths[first:last] - MATCH_BYTES + 1
        data = b"".join(raw[offset:offset + length] for offset, length in zip(offsets[first:last].tolist(), own.tolist()))
        skipped = np.repeat(np.arange(last - first) * (MATCH_BYTES - 1), sizes)
        found.append(hasher.at(np.frombuffer(data, np.uint8), np.arange(len(skipped)) + skipped, MATCH_BYTES))
    return np.concatenate(found)


def _later_spans(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> pa.Table:
    """Bytes covered by all strings but the earliest of each kind; the strings come in order of their places."""
    order = np.argsort(hashes, kind="stable")
    group = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    first = order[np.flatnonzero(group)[np.cumsum(group) - 1]]
    later = order[(docs[order] != docs[first]) | (starts[order] != starts[first])]
    return _merged(docs[later], starts[later], starts[later] + MATCH_BYTES)


def _repeated_spans(bucket: pa.Table, buckets: int) -> pa.Table:
    """Bytes covered by strings that start earlier elsewhere, from one bucket of text."""
    places = np.concatenate([np.frombuffer(value, dtype=PLACE) for value in bucket["places"].to_pylist()])
    if bucket["bucket"][0].as_py() < 0:
        return _merged(places["doc"], places["start"], places["start"] + places["length"])
    raw = b"".join(bucket["texts"].to_pylist())
    if bucket["bucket"][0].as_py() >= buckets:
        order = np.lexsort((places["start"], places["doc"]))
        return _later_spans(np.frombuffer(raw, dtype=np.uint64)[order], places["doc"][order], places["start"][order])
    offsets = np.concatenate([[0], np.cumsum(places["length"])])[:-1]
    order = np.lexsort((places["start"], places["doc"]))
    places, offsets = places[order], offsets[order]
    sizes = places["length"] - MATCH_BYTES + 1
    owner = np.repeat(np.arange(len(places)), sizes)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = _string_hashes(raw, offsets, places["length"])
    return _later_spans(hashes, places["doc"][owner], places["start"][owner] + shift)


def can_repeat() -> Column:
    """True for rows that have a place in the order and a text of 100 bytes or more."""
    return F.col("doc_id").isNotNull() & (F.octet_length("text") >= MATCH_BYTES)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (first byte and end of each, not yet joined) of repeated text.

    Only documents with any are listed, some several times.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text").where(can_repeat())

    def stored(rows: DataFrame, label: str) -> DataFrame:
        path = new_shared_path(spark, label)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // 30 // ANCHOR_BUCKET)  # an anchor stands for about 30 bytes
    anchors = _anchors_by_bucket(texts, buckets)
    limit = max(COMMON_ENTRIES, size // 30 // MOST_COMMON)

    def find_anchors(bucket: pa.Table) -> pa.Table:
        return _repeated_anchors(bucket, limit)

    found = stored(anchors.groupBy("bucket").applyInArrow(find_anchors, "doc_id long, anchors binary"), "anchors")
    often = [row.anchors for row in found.where(F.col("doc_id") == NO_DOCUMENT).select("anchors").collect()]
    common = spark.sparkContext.broadcast(np.frombuffer(b"".join(often), dtype=np.uint64))
    count = found.agg(F.sum(F.octet_length("anchors").cast("long") / 8)).first()[0] or 0
    buckets = max(LEAST_BUCKETS, int(count) * 130 // TEXT_BUCKET)  # with the bytes around, about 130
    marked = texts.join(found.groupBy("doc_id").agg(F.collect_list("anchors").alias("anchors")), "doc_id")
    pieces = _texts_by_bucket(marked.select("doc_id", "text", "anchors"), buckets, common)

    def find_spans(bucket: pa.Table) -> pa.Table:
        return _repeated_spans(bucket, buckets)

    return pieces.groupBy("bucket").applyInArrow(find_spans, "doc_id long, spans array<long>")


def _joined(spans: list[int]) -> np.ndarray:
    """Spans of one document, ordered and joined where they touch, one to a row."""
    pairs = np.array(spans, dtype=np.int64).reshape(-1, 2)
    if not len(pairs):
        return pairs
    return np.array(_merged(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1])["spans"][0].as_py()).reshape(-1, 2)


def cut_spans(text: bytes, spans: np.ndarray) -> bytes:
    """``text`` without the bytes of the joined spans."""
    ends = [0, *spans[:, 1].tolist()]
    return b"".join(text[start:end] for start, end in zip(ends, [*spans[:, 0].tolist(), len(text)]))


def _with_spans(documents: DataFrame) -> DataFrame:
    """``documents`` and the ``_spans`` of each row, null where nothing repeats.

    If there are no columns but doc_id and text, the texts are shuffled once for the search and
    this join, as both deal out the same rows by doc_id. Short texts aren't shuffled at all.
    """
    spans = repeated_spans(documents).groupBy(F.col("doc_id").alias("_doc")).agg(F.flatten(F.collect_list("spans")).alias("_spans"))
    found = documents.where(can_repeat()).join(spans, F.col("doc_id").cast("long") == F.col("_doc"), "left").drop("_doc")
    others = documents.where(~F.coalesce(can_repeat(), F.lit(False)))
    return found.union(others.withColumn("_spans", F.lit(None).cast("array<long>")))


def repeat_report(documents: DataFrame) -> DataFrame:
    """What removing repeated text leaves of each document.

    A byte goes if a 100-byte string over it also starts earlier: in a document with a smaller
    doc_id, or further up in the same one. Returns one row per row of ``documents``: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256``. A null
    text is empty; rows that repeat a doc_id with the same text count as one document; rows
    without a doc_id have no place in the order, so they are compared with nothing and keep
    their text; other columns are ignored.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(),
                                           batch.column(2).to_pylist()):
                joined, text = _joined(spans or []), text or b""
                rows.append((doc_id, len(text), int((joined[:, 1] - joined[:, 0]).sum()), len(joined),
                             hashlib.sha256(cut_spans(text, joined)).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = _with_spans(documents.select("doc_id", "text"))
    return found.select(F.col("doc_id").cast("long"), "text", "_spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated text cut out of ``text``; all rows and columns stay.

    A character that a cut runs through is dropped. Rows without a doc_id keep their text.
    """
    def cut(text, spans):
        return text if text is None or spans is None else cut_spans(text.encode(), _joined(list(spans))).decode(errors="ignore")

    def cut_all(texts, spans):
        return pd.Series([cut(*row) for row in zip(texts, spans)], dtype=object)

    cut_all.__annotations__ = {"texts": pd.Series, "spans": pd.Series, "return": pd.Series}
    return _with_spans(documents).withColumn("text", F.pandas_udf(cut_all, "string")("text", "_spans")).select(documents.columns)
