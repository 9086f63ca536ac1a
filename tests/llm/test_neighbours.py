"""Neighbour search: recall against brute force, exact scores, ties and unusable vectors."""

import numpy as np

from lakeloom.llm import jobs, neighbours
from lakeloom.session import read_table


def test_recall_and_scores_on_sample_vectors(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = read_table(spark, folder, "embeddings").where("embedding is not null").collect()
    rows = [row for row in rows if all(value is not None and np.isfinite(value) for value in row.embedding) and any(row.embedding)]
    ids, vectors = np.array([row.vec_id for row in rows]), np.array([row.embedding for row in rows], dtype=np.float64)
    found = jobs.embedding_neighbours(spark, folder).toPandas()
    right = 0
    queries = ids[ids % 20 == 0]
    assert set(found.query_id) == set(queries)
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[ids == query][0]
        scores[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and query not in set(own.vec_id)
        assert np.allclose(own.score, [scores[ids == one][0] for one in own.vec_id], atol=1e-12)
        right += len(set(best) & set(own.vec_id))
    assert right >= 0.9 * 20 * len(queries)


def test_ties_and_unusable_vectors(spark):
    rows = [(number, [1.0, 0.0], "x") for number in range(40)] + [
        (40, None, "x"), (41, [0.0, 0.0], "x"), (42, [float("nan"), 1.0], "x"), (43, [1.0, None], "x"), (44, [3.0], "x"),
        (45, [float("inf"), 1.0], "x"), (46, [0.5, 2.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id in (3, 40, 46)"), 5).collect()
    assert sorted((row.query_id, row["rank"], row.vec_id) for row in found) == [
        *((3, place + 1, one) for place, one in enumerate((0, 1, 2, 4, 5))),
        *((46, place + 1, one) for place, one in enumerate(range(5)))]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors, 5).count() == 0
    assert neighbours.nearest_neighbours(vectors, vectors.limit(0), 5).count() == 0


def test_parts_are_balanced():
    vectors = np.random.default_rng(0).standard_normal((2000, 8))
    graph = neighbours.neighbour_graph(vectors, 8)
    label = neighbours.cut_graph(vectors, graph, 7)
    assert np.bincount(label, minlength=7).max() <= np.ceil(1.1 * 2000 / 7)


def test_rows_and_queries_meet_once_in_groups_of_bounded_size(spark):
    rows = spark.range(300).selectExpr("id as vec_id", "cast(id % 2 as int) as part")
    queries = spark.range(1000).selectExpr("id as vec_id", "cast(id % 3 as int) as part")
    indexed, asked = neighbours.in_blocks(rows, queries, {0: 2, 1: 3}, 5)
    assert asked.groupBy(*neighbours.GROUP).count().agg({"count": "max"}).first()[0] < 120
    pairs = indexed.withColumnRenamed("vec_id", "row_id").join(asked, list(neighbours.GROUP))
    expected = rows.withColumnRenamed("vec_id", "row_id").join(queries, "part").count()
    assert pairs.count() == pairs.select("row_id", "vec_id").distinct().count() == expected


def test_different_vectors_that_tie_rank_by_id(spark):
    pairs = [(one, other) for one in range(12) for other in range(one)]
    order = np.random.default_rng(1).permutation(len(pairs)).tolist()
    rows = [(number, [float(place in pair) for place in range(12)]) for number, pair in zip(order, pairs)]
    vectors = spark.createDataFrame([*rows, (100, [1.0] * 12)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 100"), 5).orderBy("rank").collect()
    assert [row.vec_id for row in found] == [0, 1, 2, 3, 4]
