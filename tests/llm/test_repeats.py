"""Repeated passages against a search for every 100-byte string in order."""

import hashlib
import random

from lakeloom.llm import jobs, repeats
from lakeloom.session import read_table


def brute_force(documents):
    """Expected digest by doc_id."""
    seen, result = set(), {}
    for doc_id, text in sorted(documents, key=lambda row: row[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - 99):
            string = raw[start:start + 100]
            if string in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(byte for byte, out in zip(raw, gone) if not out)
        runs = sum(out and not (place and gone[place - 1]) for place, out in enumerate(gone))
        result[doc_id] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return result


def report(rows):
    return {row.doc_id: tuple(row[1:]) for row in rows}


def test_sample_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = [tuple(row) for row in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    expected = brute_force(documents)
    assert any(row[1] for row in expected.values())
    assert report(jobs.text_without_repeats(spark, folder).collect()) == expected


def test_odd_texts(spark):
    rng = random.Random(8)

    def text(size):
        return "".join(rng.choice("abcdefgh é漢") for _ in range(size))

    passage = text(150)
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 3000, "ab " * 2000, passage, text(300) + passage + text(50),
             passage + passage[:120] + text(20) + passage, text(40) + passage[10:105], *[text(500) + passage[::-1]] * 40, text(70_000)]
    documents = list(enumerate(texts, start=-3))
    rng.shuffle(documents)
    rows = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    assert report(repeats.repeat_report(rows).collect()) == brute_force(documents)


def test_removal_keeps_rows_and_columns(spark):
    text = "".join(map(str, range(100)))
    rows = spark.createDataFrame([(1, text, "a"), (2, "é" + text, "b"), (2, "é" + text, "b"), (3, None, "c")],
                                 "doc_id long, text string, spans string")
    cut = repeats.remove_repeats(rows)
    assert cut.columns == rows.columns
    assert sorted((row.doc_id, row.text or "") for row in cut.collect()) == [(1, text), (2, "é"), (2, "é"), (3, "")]
    assert repeats.repeat_report(rows.limit(0)).count() == 0


def test_rows_without_an_id_keep_their_text(spark):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(200))
    known = [((1 << 60) + number, f"{number} {passage}") for number in range(4)]
    rows = spark.createDataFrame([*known, (None, passage), (None, passage)], "doc_id long, text string").coalesce(1)
    found = repeats.repeat_report(rows).collect()
    assert [row.n_removed for row in found if row.doc_id is None] == [0, 0]
    assert report(row for row in found if row.doc_id is not None) == brute_force(known)


def test_strings_around_common_anchors_are_dealt_by_their_own_hashes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_ENTRIES", 3)
    rng = random.Random(5)

    def text(size):
        return "".join(rng.choice("abcdefgh ") for _ in range(size))

    passage = text(180)
    ends = [text(60) for _ in range(5)]
    documents = [(number, text(rng.randrange(150)) + passage + rng.choice(ends) + text(80)) for number in range(60)]
    documents += [(number, "ab " * 100 + passage) for number in range(60, 70)]
    rows = spark.createDataFrame(documents, "doc_id long, text string").repartition(6)
    sizes = []
    deal = repeats._texts_by_bucket

    def watched(marked, buckets, common):
        pieces = deal(marked, buckets, common)
        sizes.extend(row[0] for row in pieces.where(f"bucket >= {buckets}").groupBy("bucket").count().select("count").collect())
        return pieces

    monkeypatch.setattr(repeats, "_texts_by_bucket", watched)
    assert report(repeats.repeat_report(rows).collect()) == brute_force(documents)
    assert len(sizes) > 30
