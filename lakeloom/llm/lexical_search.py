"""Ranked lexical search: the highest-scoring documents for every query text.

Documents stay where they are: every task walks its own documents in strides of a few
megabytes, indexes a stride and answers all queries on it. A query's short posting lists are
summed into accumulators first; these then act as one more list with a known largest score
beside the long lists, and documents that cannot reach the best found in earlier strides are
skipped. Only the best of each task are ranked against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm import textwords

BLOCK_BYTES = 4 << 20  # about the most query text that is sent to the tasks at once
SHORT_SHARE = 16  # lists that hold at most one in this many documents are summed beforehand


@dataclass
class Queries:
    """Query texts as terms: ``terms`` are distinct hashes, ``wanted`` each query's places and repeats."""

    ids: list
    terms: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]


@dataclass
class Weights:
    """What scores need to know of all documents: their number, their terms, and each term's weight."""

    documents: int
    length: int
    terms: np.ndarray


@dataclass
class Postings:
    """One batch's index: for each query term the documents that hold it, and their scores."""

    starts: np.ndarray  # one entry more than terms
    documents: np.ndarray
    scores: np.ndarray
    highest: np.ndarray  # of each term's list
    size: int


def read_queries(rows: list[tuple[object, str | None]]) -> Queries:
    """The terms of each query; a null text has none."""
    words = textwords.words_of([None if text is None else text.encode() for _, text in rows], textwords.ALNUM_WORDS)
    terms, place = np.unique(words.hashes, return_inverse=True)
    wanted = [np.unique(place[start:end], return_counts=True) for start, end in zip(words.first, words.first[1:])]
    return Queries([item_id for item_id, _ in rows], terms, wanted)


def _term_counts(texts: list[bytes | None], terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each document's length, and for every (term, document) pair that occurs its count, by term."""
    words = textwords.words_of(texts, textwords.ALNUM_WORDS)
    lengths = np.diff(words.first)
    if not len(terms):
        return lengths, *[np.zeros(0, np.int64)] * 3
    place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = np.flatnonzero(terms[place] == words.hashes)
    pairs, counts = np.unique(place[known] * len(texts) + words.document_of_word()[known], return_counts=True)
    return lengths, *np.divmod(pairs, len(texts)), counts


def _statistics(documents: DataFrame, queries: Queries) -> Weights:
    """Count documents, terms and, for each query term, the documents that hold it."""
    shared = documents.sparkSession.sparkContext.broadcast(queries.terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, texts in textwords.small_batches(batch):
                lengths, term, _, _ = _term_counts(texts, terms)
                totals[:-2] += np.bincount(term, minlength=len(terms))
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals[places])], names=["place", "total"])

    counted = documents.select("text").mapInArrow(scan, "place long, total long").groupBy("place").agg(F.sum("total"))
    totals = np.zeros(len(queries.terms) + 2, np.int64)
    for place, total in counted.collect():
        totals[place] = total
    count = int(totals[-2])
    weights = np.floor(1000 * np.log((2 * count + 2) / (2 * totals[:-2] + 1))).astype(np.int64)
    return Weights(count, int(totals[-1]), weights)


def index_batch(texts: list[bytes | None], queries: Queries, weights: Weights) -> Postings:
    """Posting lists of the query terms over one batch of documents."""
    lengths, term, document, count = _term_counts(texts, queries.terms)
    damping = 25 + 75 * lengths * weights.documents // max(weights.length, 1)
    scores = weights.terms[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[document]))
    starts = np.searchsorted(term, np.arange(len(queries.terms) + 1))
    highest = np.zeros(len(queries.terms), np.int64)
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        highest[filled] = np.maximum.reduceat(scores, starts[filled])
    return Postings(starts, document, scores, highest, len(texts))


def best_documents(postings: Postings, terms: np.ndarray, repeats: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of one batch that score ``least`` or more for one query, and their scores.

    Documents that cannot reach ``least`` are skipped without being scored in full.
    """
    sizes = postings.starts[terms + 1] - postings.starts[terms]
    short = sizes * SHORT_SHARE <= postings.size
    sums = np.zeros(postings.size, np.int64)
    for term, repeat in zip(terms[short & (sizes > 0)], repeats[short & (sizes > 0)]):
        own = slice(postings.starts[term], postings.starts[term + 1])
        sums[postings.documents[own]] += postings.scores[own] * repeat
    # The accumulators are one list, the long lists are the others; highest scores come first.
    lists = [(int(sums.max(initial=0)), -1, 1)] + [
        (int(postings.highest[term] * repeat), int(term), int(repeat)) for term, repeat in zip(terms[~short], repeats[~short])]
    lists.sort(reverse=True)
    rest = np.cumsum([0] + [highest for highest, _, _ in reversed(lists)])[::-1]  # still possible from each list on

    def documents_of(term: int) -> np.ndarray:
        if term < 0:
            return np.flatnonzero(sums)
        return postings.documents[postings.starts[term]:postings.starts[term + 1]]

    # A document found in none of the first lists gets at most what the other lists can give.
    needed = int(np.count_nonzero(rest[:-1] >= least))
    if not needed:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    seen = np.zeros(postings.size, bool)
    for _, term, _ in lists[:needed]:
        seen[documents_of(term)] = True
    found = np.flatnonzero(seen)
    scores = np.zeros(len(found), np.int64)
    for place, (_, term, repeat) in enumerate(lists):
        reachable = scores + rest[place] >= least
        if not reachable.all():
            found, scores = found[reachable], scores[reachable]
        if not len(found):
            break
        if term < 0:
            scores = scores + sums[found]
            continue
        own = slice(postings.starts[term], postings.starts[term + 1])
        documents = postings.documents[own]
        at = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
        scores = scores + np.where(documents[at] == found, postings.scores[own][at] * repeat, 0)
    enough = scores >= least
    return found[enough], scores[enough]


def _search_block(documents: DataFrame, queries: Queries, count: int) -> DataFrame:
    """The best documents of every task for each query of one block."""
    shared = documents.sparkSession.sparkContext.broadcast((queries, _statistics(documents, queries)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.ids)
        for batch in batches:
            for part, texts in textwords.small_batches(batch):
                postings = index_batch(texts, asked, weights)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                for number, (terms, repeats) in enumerate(asked.wanted):
                    known, points = best[number]
                    least = int(points[-1]) if len(points) == count else 1
                    found, scores = best_documents(postings, terms, repeats, least)
                    if len(found):
                        known, points = np.concatenate([known, ids[found]]), np.concatenate([points, scores])
                        order = np.lexsort((known, -points))[:count]
                        best[number] = known[order], points[order]
        sizes = [len(known) for known, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
             pa.array(np.concatenate([known for known, _ in best]).astype(np.int64)),
             pa.array(np.concatenate([points for _, points in best]).astype(np.int64))],
            names=["query", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull()).mapInArrow(
        scan, "query int, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, count: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``count`` highest-scoring documents for every row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by smaller
    ``doc_id``, and only scores above 0 are returned. Terms are runs of letters, digits and
    non-ASCII characters, without regard to ASCII case; a rare term weighs more, a long document
    less. Repeated items are asked once, and items that share an id are ranked each on its own.
    Null and empty texts match nothing. Rows without a ``doc_id`` count in the statistics but
    are never returned. Items are asked in blocks of about ``block_bytes`` of text.
    """
    spark = documents.sparkSession
    asked = items.select("item_id", "text").where(F.length("text") > 0).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // block_bytes)
    results = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = sorted(((row.item_id, row.text) for row in part.collect()), key=repr)
        if rows:
            names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)],
                                          f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
            order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
            ranked = _search_block(documents, read_queries(rows), count).withColumn(
                "rank", F.row_number().over(order)).where(F.col("rank") <= count)
            results.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return asked.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, results)
