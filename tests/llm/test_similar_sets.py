"""The similarity join against a comparison of all pairs."""

import itertools
import random
import re

import numpy as np

from lakeloom.llm import components, jobs, similar_sets
from lakeloom.session import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = {code: code + 32 for code in range(65, 91)}


def brute_force(documents):
    """Expected (n_shingles, component_id) by doc_id."""
    sets = {}
    for doc_id, text in documents:
        words = WORD.findall((text or "").translate(CAPITALS))
        size = min(5, len(words))
        sets[doc_id] = frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if size else frozenset()
    least = {doc_id: doc_id for doc_id in sets}

    def find(node):
        while least[node] != node:
            node = least[node]
        return node

    by_size = sorted((len(own), doc_id) for doc_id, own in sets.items() if own)
    for place, (size, one) in enumerate(by_size):
        for larger, other in itertools.islice(by_size, place + 1, None):
            if 100 * size < 75 * larger:
                break
            common = len(sets[one] & sets[other])
            if 100 * common >= 75 * (size + larger - common):
                low, high = sorted((find(one), find(other)))
                least[high] = low
    return {doc_id: (len(sets[doc_id]), find(doc_id)) for doc_id in sets}


def found(spark, documents):
    rows = similar_sets.similar_components(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert len(rows) == len(documents)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def test_sample_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents = [tuple(row) for row in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    expected = brute_force(documents)
    assert len({component for _, component in expected.values()}) < len(expected)
    rows = jobs.near_duplicate_components(spark, folder).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == expected


def test_large_groups_common_passages_and_odd_texts(spark):
    rng = random.Random(5)

    def words(count):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(count)]

    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one  two\nthree", "x " * 50_000, "x x x x x x", "Ä ä É é", "ä ä é é"]
    original = words(150)
    for _ in range(90):  # near copies, not all near each other
        copy = list(original)
        for _ in range(rng.randrange(1, 7)):
            copy[rng.randrange(150)] = words(1)[0]
        texts.append(" ".join(copy))
    passage = words(60)
    texts += [" ".join(passage + words(rng.choice((5, 18, 25, 200)))) for _ in range(120)]
    texts += [" ".join(original)] * 3
    documents = [(7 * number, text) for number, text in enumerate(texts)]
    rng.shuffle(documents)
    assert found(spark, documents) == brute_force(documents)


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(3, "a b", "x"), (3, "a b", "x"), (9, "a b", None), (4, None, "y"), (5, None, "y")],
                                 "doc_id long, text string, component_id string")
    kept = similar_sets.keep_one_of_each(rows)
    assert kept.columns == rows.columns and sorted(row.doc_id for row in kept.collect()) == [3, 3, 4, 5]
    assert similar_sets.keep_one_of_each(rows.limit(0)).count() == 0


def test_similar_sets_share_the_signatures_they_need():
    rng = np.random.default_rng(3)
    for size in (3, 17, 90, 129, 200, 260, 1000, 5000):
        base = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        for _ in range(40):
            gone = rng.integers(0, size // 7 + 1)
            new = rng.integers(0, 1 << 63, gone).astype(np.uint64)
            other = np.unique(np.concatenate([rng.permutation(base)[gone:], new]))
            common = len(np.intersect1d(base, other))
            if 100 * common < 75 * (len(base) + len(other) - common):
                continue
            one, two = ({band: (need, set(values.tolist())) for band, need, values in similar_sets.signatures(own)}
                        for own in (base, other))
            assert any(len(one[band][1] & two[band][1]) >= max(one[band][0], two[band][0]) for band in one.keys() & two.keys())


def test_components_of_chains_and_stars(spark):
    links = [(number, number + 1) for number in range(40)] + [(100, number) for number in range(101, 160)] + [(5, 5), (7, None)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in rows} == {
        **{number: 0 for number in range(41)}, **{number: 100 for number in range(100, 160)}}


def test_rows_without_an_id_stay(spark):
    text = " ".join(f"word{number}" for number in range(40))
    rows = spark.createDataFrame([("a", 1, text), ("b", 2, text), ("c", None, text), ("d", None, text)],
                                 "name string, doc_id long, text string")
    kept = similar_sets.keep_one_of_each(rows)
    assert kept.columns == rows.columns and sorted(row.name for row in kept.collect()) == ["a", "c", "d"]
