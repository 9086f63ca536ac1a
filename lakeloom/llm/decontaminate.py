"""Benchmark decontamination: find test passages in training documents and take them out.

The benchmark's word windows are broadcast as a hash table. Every document's windows are
looked up in it, hits are verified word for word, and the words inside them are marked.
A benchmark too large for one table is cut into slices of whole items, one scan each, so
what is broadcast never exceeds ``slice_bytes`` of benchmark text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm import textwords

WINDOW_WORDS = 10
SLICE_BYTES = 32 << 20
_FILTER_BITS = 1 << 22


@dataclass
class WindowTable:
    """Benchmark windows: for each length their hashes, and item ids by exact words."""

    hashes: dict[int, np.ndarray]
    items: dict[bytes, list[str]]


def _window_text(words: textwords.Words, first: int, size: int) -> bytes:
    return b" ".join(words.data[words.starts[i]:words.ends[i]].tobytes()
                     for i in range(first, first + size)).lower()


def window_table(items: list[tuple[object, str | None]], window: int = WINDOW_WORDS) -> WindowTable:
    """Windows of benchmark items; an item shorter than a window is one window itself."""
    words = textwords.words_of([None if text is None else text.encode() for _, text in items],
                               textwords.ALNUM_WORDS)
    found: dict[bytes, dict[str, None]] = {}
    hashes: dict[int, set[int]] = {}
    for row, (item_id, _) in enumerate(items):
        start, end = int(words.first[row]), int(words.first[row + 1])
        size = min(window, end - start)
        if size == 0:
            continue
        values = textwords.window_hashes(words.hashes[start:end], size)
        hashes.setdefault(size, set()).update(values.tolist())
        for first in range(start, end - size + 1):
            ids = found.setdefault(_window_text(words, first, size), {})
            if item_id is not None:
                ids[str(item_id)] = None
    return WindowTable({size: np.array(sorted(values), dtype=np.uint64)
                        for size, values in hashes.items()},
                       {key: list(ids) for key, ids in found.items()})


def _scan(texts: list[bytes | None], table: WindowTable,
          filters: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[set[str]], textwords.Words]:
    """Words per document, a hit mark per word, and the items found in each document."""
    words = textwords.words_of(texts, textwords.ALNUM_WORDS)
    document = words.document_of_word()
    marks = np.zeros(len(words.hashes) + 1, dtype=np.int32)
    items: list[set[str]] = [set() for _ in texts]
    for size, known in table.hashes.items():
        values = textwords.window_hashes(words.hashes, size)
        if not len(values):
            continue
        maybe = np.flatnonzero(filters[size][(values & np.uint64(_FILTER_BITS - 1)).astype(np.int64)])
        maybe = maybe[document[maybe] == document[maybe + size - 1]]
        at = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
        for first in maybe[known[at] == values[maybe]].tolist():
            ids = table.items.get(_window_text(words, first, size))
            if ids is not None:
                marks[first] += 1
                marks[first + size] -= 1
                items[document[first]].update(ids)
    return np.diff(words.first), np.cumsum(marks[:-1]) > 0, items, words


def _filters(table: WindowTable) -> dict[int, np.ndarray]:
    filters = {}
    for size, known in table.hashes.items():
        filters[size] = np.zeros(_FILTER_BITS, dtype=bool)
        filters[size][(known & np.uint64(_FILTER_BITS - 1)).astype(np.int64)] = True
    return filters


def _slices(benchmark: DataFrame, slice_bytes: int) -> Iterator[list[tuple[object, str | None]]]:
    """The benchmark in slices of whole items, each of about ``slice_bytes`` at most."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = -(-size // slice_bytes) or 1
    rows = benchmark.select("item_id", "text")
    for number in range(count):
        part = rows if count == 1 else rows.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number)
        yield [(row.item_id, row.text) for row in part.collect()]


def mark_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Where each document repeats benchmark text.

    Returns one row per row of ``documents``: ``doc_id``, ``n_words``, ``hit_runs`` (pairs of
    first word and end word of each run inside benchmark windows, counted from 0) and
    ``item_ids`` (ids, as strings and sorted, of the items found). Words are runs of letters,
    digits and non-ASCII characters, compared without regard to ASCII case. A null or empty
    text has no words and no hits; an empty benchmark hits nothing; an item without an id
    still marks words. Repeated rows are judged each on its own; other columns are ignored.
    """
    spark = documents.sparkSession
    marked = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                              F.array().cast("array<long>").alias("hit_runs"),
                              F.array().cast("array<string>").alias("item_ids"))
    schema = marked.schema
    for items in _slices(benchmark, slice_bytes):
        shared = spark.sparkContext.broadcast(window_table(items, window))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table = shared.value
            filters = _filters(table)
            for batch in batches:
                for part, texts in textwords.small_batches(batch):
                    counts, hit, found, words = _scan(texts, table, filters)
                    runs, ids = [], []
                    before = zip(part.column(3).to_pylist(), part.column(4).to_pylist())
                    for row, (old_runs, old_ids) in enumerate(before):
                        own = hit[words.first[row]:words.first[row + 1]].copy()
                        for start, end in zip(old_runs[::2], old_runs[1::2]):
                            own[start:end] = True
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
                        runs.append(edges)
                        ids.append(sorted(found[row].union(old_ids), key=str.encode))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(1), pa.array(counts, pa.int64()),
                         pa.array(runs, pa.list_(pa.int64())), pa.array(ids, pa.list_(pa.string()))],
                        names=["doc_id", "text", "n_words", "hit_runs", "item_ids"])

        marked = marked.mapInArrow(scan, schema)
    return marked.drop("text")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items found."""
    marked = mark_contamination(documents, benchmark)
    n_hit = F.aggregate(F.sequence(F.lit(1), F.size("hit_runs")), F.lit(0).cast("long"),
                        lambda total, i: total + F.when(i % 2 == 0, F.element_at("hit_runs", i))
                        .otherwise(-F.element_at("hit_runs", i)))
    n_hit = F.when(F.size("hit_runs") == 0, F.lit(0).cast("long")).otherwise(n_hit)
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_runs") > 0).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``documents`` without those that repeat a benchmark window; all columns are kept.

    Documents with a null text stay, as they hold no benchmark text.
    """
    spark = documents.sparkSession
    tables = [spark.sparkContext.broadcast(window_table(items, window))
              for items in _slices(benchmark, slice_bytes)]

    def scanner(shared):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = _filters(shared.value)
            for batch in batches:
                for part, texts in textwords.small_batches(batch):
                    _, hit, _, words = _scan(texts, shared.value, filters)
                    sums = np.concatenate([[0], np.cumsum(hit)])
                    yield part.filter(pa.array(sums[words.first[1:]] == sums[words.first[:-1]]))
        return keep

    return reduce(lambda rows, shared: rows.mapInArrow(scanner(shared), documents.schema),
                  tables, documents)


def cut_contaminated(text: str | None, hit_runs: list[int]) -> str | None:
    """A text without the words of ``hit_runs``; each run leaves a line break behind."""
    if not text or not hit_runs:
        return text
    words = textwords.words_of([text.encode()], textwords.ALNUM_WORDS)
    raw, kept, at = text.encode(), [], 0
    for start, end in zip(hit_runs[::2], hit_runs[1::2]):
        kept.append(raw[at:words.starts[start]])
        at = int(words.ends[end - 1])
    return b"\n".join([*kept, raw[at:]]).decode()
