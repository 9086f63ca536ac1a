import math
import re
from collections import Counter

import numpy as np

from lakeloom.llm import lexical_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in WORD.findall(text or "")]


def plain_search(documents, items, count=10):
    lists = {doc_id: terms_of(text) for doc_id, text in documents}
    total = sum(1 for terms in lists.values() if terms)
    length = sum(map(len, lists.values()))
    holders = Counter(term for terms in lists.values() for term in set(terms))
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in lists.items():
            damping = 25 + (75 * len(terms) * total) // max(length, 1)
            tf = Counter(terms)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                        * ((10 ** 9 * tf[term]) // (1000 * tf[term] + 8 * damping)) for term in terms_of(text) if tf[term])
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return sorted(found)


def made_up_tables(seed, documents=600):
    rng = np.random.default_rng(seed)
    words = ["the", "of", "Ação", "x1", *(f"w{i}" for i in range(300))]
    chance = 1 / np.arange(1, len(words) + 1)
    chance /= chance.sum()
    docs = [(int(i), " ".join(rng.choice(words, rng.integers(1, 60), p=chance))) for i in rng.permutation(documents)]
    docs += [(documents + i, docs[0][1]) for i in range(30)] + [(9000, None), (9001, ""), (9002, "... --")]
    items = [(i, " ".join(rng.choice(words, rng.integers(1, 25)))) for i in range(40)]
    return docs, items + [(90, None), (91, "!"), (92, "nowhere"), (93, docs[0][1])]


def test_same_ranking_as_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search.textwords, "BATCH_BYTES", 3000)
    docs, items = made_up_tables(1)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(docs, items)
    for block_bytes in (1 << 20, 1000):
        found = lexical_search.search(table, asked, block_bytes=block_bytes)
        assert sorted(tuple(row) for row in found.collect()) == expected


def test_skipping_keeps_every_document_that_reaches_the_bound():
    docs, items = made_up_tables(2)
    asked = lexical_search.read_queries(items)
    weights = lexical_search.Weights(600, 18_000, np.arange(1, len(asked.terms) + 1) * 7)
    postings = lexical_search.index_batch([text and text.encode() for _, text in docs], asked, weights)
    for terms, repeats in asked.wanted:
        every = dict(zip(*(part.tolist() for part in lexical_search.best_documents(postings, terms, repeats, 1))))
        for least in sorted(every.values())[::50]:
            some = dict(zip(*(part.tolist() for part in lexical_search.best_documents(postings, terms, repeats, least))))
            assert some == {document: score for document, score in every.items() if score >= least}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (None, "a"), (3, None)], "item_id long, text string")
    assert [(row.item_id, row.rank, row.doc_id) for row in lexical_search.search(docs, items).collect()] == [
        (None, 1, 1), (None, 2, 1)]
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
