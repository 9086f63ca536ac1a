"""Nearest neighbours by inner product, through learned partitions.

A bounded sample's neighbour graph is cut into balanced parts, and a linear classifier
learns which part a vector belongs to. Every row is indexed in its most probable part; a
query is compared in double precision with all rows of its few most probable parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000  # the most rows that the partitions are learned from
ROWS_PER_PART, MOST_PARTS = 2_000, 256
GRAPH_NEIGHBOURS = 16
COVERAGE = 0.95  # share of the sample's neighbours that the probed parts must hold
BLOCK_ROWS = 20_000  # about the most rows, and the most queries, that are compared at once
GROUP = ("part", "block", "query_block")


@dataclass
class PartitionModel:
    """Classifier weights (one row per part, bias last) and how many parts to probe."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, best first."""
        scores = _unit(vectors) @ self.weights[:, :-1].T + self.weights[:, -1]
        return np.argsort(-scores, axis=1, kind="stable")[:, :count]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """Each row's ``count`` nearest other rows by inner product."""
    found = []
    for at in range(0, len(vectors), 200):
        scores = vectors[at:at + 200] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count].astype(np.int32))
    return np.concatenate(found)


def cut_graph(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 6) -> np.ndarray:
    """A part for each node, none over a tenth larger than the mean, with few edges cut.

    Starts from halves along main directions; then nodes move to the part that holds most
    of their neighbours while it has room.
    """
    label = np.zeros(len(vectors), dtype=np.int64)
    waiting = [(np.arange(len(vectors)), 0, parts)]
    while waiting:
        rows, first, count = waiting.pop()
        if count == 1 or len(rows) < 2:
            label[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ direction, kind="stable")]
        half = count // 2
        middle = len(rows) * half // count
        waiting += [(order[:middle], first, half), (order[middle:], first + half, count - half)]
    room = int(np.ceil(1.1 * len(vectors) / parts))
    sizes = np.bincount(label, minlength=parts)
    ends = np.concatenate([graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])])
    starts = np.concatenate([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    for _ in range(sweeps):
        near = np.zeros((len(vectors), parts), dtype=np.int32)
        np.add.at(near, (starts, label[ends]), 1)
        best = near.argmax(axis=1)
        gain = near[np.arange(len(near)), best] - near[np.arange(len(near)), label]
        for node in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[best[node]] < room:
                sizes[label[node]] -= 1
                sizes[best[node]] += 1
                label[node] = best[node]
    return label


def fit_partitions(vectors: np.ndarray, parts: int, steps: int = 150) -> PartitionModel:
    """Learn parts from sample vectors, and how many to probe for ``COVERAGE``."""
    count = min(GRAPH_NEIGHBOURS, len(vectors) - 1)
    if parts < 2 or count < 1:
        return PartitionModel(np.zeros((1, vectors.shape[1] + 1), np.float32), 1)
    graph = neighbour_graph(vectors.astype(np.float32), count)
    label = cut_graph(vectors, graph, parts)
    # A vector's own part counts half, its neighbours' parts the rest.
    wanted = np.zeros((len(vectors), parts), dtype=np.float32)
    wanted[np.arange(len(vectors)), label] = 0.5
    np.add.at(wanted, (np.repeat(np.arange(len(graph)), count), label[graph.ravel()]), 0.5 / count)
    rows = np.hstack([_unit(vectors), np.ones((len(vectors), 1), np.float32)])
    weights = np.zeros((parts, rows.shape[1]), dtype=np.float32)
    ahead, rate = weights, np.float32(60.0)
    for step in range(steps):
        scores = rows @ ahead.T
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        following = ahead - rate * ((chance - wanted).T @ rows / len(rows) + np.float32(1e-6) * ahead)
        ahead = following + np.float32(step / (step + 3)) * (following - weights)
        weights = following
    model = PartitionModel(weights, parts)
    ranked = model.ranked(vectors, parts)
    place = np.argsort(ranked, axis=1)  # of each part in a row's ranking
    home = ranked[:, 0]
    depth = np.sort(place[np.repeat(np.arange(len(graph)), count), home[graph.ravel()]])
    model.probes = int(depth[int(COVERAGE * (len(depth) - 1))]) + 1
    return model


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def _best_in_block(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """Each query's nearest rows of one block."""
    names = ["query_id", "vec_id", "score"]
    if rows.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    rows = rows.sort_values("vec_id")
    # Equal vectors are compared once; of them only the smallest ids can be returned.
    kinds, kind = np.unique(np.stack([np.frombuffer(value, np.float64) for value in rows["vector"]]), axis=0, return_inverse=True)
    order = np.argsort(kind.ravel(), kind="stable")
    ids, first = rows["vec_id"].to_numpy()[order], np.searchsorted(kind.ravel()[order], np.arange(len(kinds) + 1))
    longest = np.linalg.norm(kinds, axis=1).max()
    found = []
    for at in range(0, len(queries), 256):
        part = queries.iloc[at:at + 256]
        asked = np.stack([np.frombuffer(value, np.float64) for value in part["vector"]])
        scores = asked @ kinds.T
        take = min(count + 1, len(kinds))
        last = -np.partition(-scores, take - 1, axis=1)[:, take - 1]
        # All that tie with the last one, but for rounding, are ranked by exact score and smallest id.
        least = last - 1e-12 * np.linalg.norm(asked, axis=1) * longest
        for query, vector, own, bound in zip(part["vec_id"], asked, scores, least):
            chosen = np.flatnonzero(own >= bound)
            exact = (kinds[chosen] * vector).sum(axis=1)
            if len(chosen) > take:
                order = np.lexsort((ids[first[chosen]], -exact))[:take]
                chosen, exact = chosen[order], exact[order]
            best = [(-score, int(one), query) for score, place in zip(exact, chosen)
                    for one in ids[first[place]:min(first[place + 1], first[place] + count + 1)] if one != query]
            found.extend((query, one, -score) for score, one, _ in sorted(best)[:count])
    return pd.DataFrame(found, columns=names)


def in_blocks(indexed: DataFrame, asked: DataFrame, blocks: dict[int, int], query_blocks: int) -> tuple[DataFrame, DataFrame]:
    """Rows and queries of each part, dealt so that every pair of them meets in one ``GROUP``.

    ``blocks`` says into how many blocks the rows of each part are split.
    """
    count = F.create_map(*(F.lit(int(value)) for pair in blocks.items() for value in pair))[F.col("part")]
    indexed = indexed.withColumn("block", F.pmod(F.xxhash64("vec_id"), count).cast("int")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = asked.where(count.isNotNull()).withColumn("block", F.explode(F.sequence(F.lit(0), count - 1))).withColumn(
        "query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    return indexed, asked


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the inner product in double precision; equal scores rank by smaller vec_id,
    and a row is no neighbour of its own vec_id. Vectors that are null, zero, of another
    length than most, or hold a null or a number that isn't finite take no part. Other
    columns are ignored; empty tables give no rows.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        sound = F.forall(values, lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
        return rows.select(F.col("vec_id").cast("long"), values.alias("embedding")).where(
            sound & F.exists(values, lambda value: value != 0))

    rows = usable(vectors)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == lengths.length)
    share = min(1.0, 1.2 * SAMPLE_ROWS / lengths["count"])
    # Chosen by a hash of the vector, so a vector that fills a third of the table counts once.
    sample = rows.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < int(share * (1 << 30))).select(
        "embedding").distinct().limit(SAMPLE_ROWS).toPandas()["embedding"]
    learned = np.array(sample.tolist(), dtype=np.float64).reshape(-1, lengths.length)
    parts = min(MOST_PARTS, lengths["count"] // ROWS_PER_PART, len(learned) // 40)
    shared = spark.sparkContext.broadcast(fit_partitions(learned, parts))

    def placed(probes: int | None):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    values = _matrix(batch.column(1))
                    wanted = shared.value.ranked(values, probes or shared.value.probes)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array([value.tobytes() for value in values], pa.binary()),
                         pa.array(list(wanted.astype(np.int32)), pa.list_(pa.int32()))], names=["vec_id", "vector", "parts"])
        return place

    schema = "vec_id long, vector binary, parts array<int>"
    indexed = rows.mapInArrow(placed(1), schema).select("vec_id", "vector", F.col("parts")[0].alias("part"))
    # One number for each of at most MOST_PARTS parts: into how many blocks it is split.
    blocks = {row.part: -(-row["count"] // BLOCK_ROWS) for row in indexed.groupBy("part").count().collect()}
    asked = usable(queries).where(F.size("embedding") == lengths.length).mapInArrow(placed(None), schema).select(
        "vec_id", "vector", F.explode("parts").alias("part"))
    indexed, asked = in_blocks(indexed, asked, blocks, max(1, -(-queries.count() // BLOCK_ROWS)))

    def search(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return _best_in_block(key, rows, queries, count)

    near = indexed.groupBy(*GROUP).cogroup(asked.groupBy(*GROUP)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")
