"""Benchmark decontamination against a word-by-word search."""

import hashlib
import re

from lakeloom.llm import decontaminate, jobs
from lakeloom.session import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {code: code + 32 for code in range(65, 91)}


def brute_force(documents, items):
    """Expected digest per document."""
    wanted = []
    for item_id, text in items:
        words = WORD.findall((text or "").translate(CAPITALS))
        size = min(10, len(words))
        windows = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()
        wanted.append((item_id, size, windows))
    result = {}
    for doc_id, text in documents:
        words = WORD.findall((text or "").translate(CAPITALS))
        hit, ids = set(), set()
        for item_id, size, windows in wanted:
            for i in range(len(words) - size + 1):
                if size and tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        result[doc_id] = (len(words), len(hit), len(ids), digest, bool(hit))
    return result


def test_report_equals_brute_force_on_odd_texts(spark):
    item = "One two three four five six seven eight nine ten eleven twelve"
    items = [(1, item), (2, "Kurz, ÄÖÜ!"), (3, None), (4, "..."), (10, "one two three four five six seven eight nine ten"),
             (2, "Kurz, ÄÖÜ!")]
    documents = [(1, None), (2, ""), (3, "x " + item.upper() + " y"), (4, "kurz---ÄÖÜ kurz äöü"),
                 (5, "one two three four five six seven eight nine"), (6, "a" * 300_000 + " kurz ÄÖÜ"),
                 (7, item + " " + item), (8, "?!"), (9, "two three four five six seven eight nine ten eleven")]
    found = decontaminate.contamination_report(
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"))
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == brute_force(documents, items)


def test_report_equals_brute_force_on_sample_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = [tuple(row) for row in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    items = [tuple(row) for row in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    found = jobs.benchmark_contamination(spark, folder).collect()
    expected = brute_force(documents, items)
    assert any(row[-1] for row in expected.values())
    assert {row[0]: tuple(row[1:]) for row in found} == expected


def test_benchmark_in_slices_gives_the_same_marks(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    whole = decontaminate.mark_contamination(documents, benchmark)
    sliced = decontaminate.mark_contamination(documents, benchmark, slice_bytes=3000)
    assert sorted(whole.collect()) == sorted(sliced.collect())


def test_dropping_keeps_clean_rows_and_all_columns(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    documents = spark.createDataFrame(
        [(1, item, "kept?", 5), (2, "clean text", None, 6), (3, None, "null text", 7), (2, "clean text", None, 6)],
        "doc_id long, text string, item_ids string, n_words int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == [2, 2, 3]
    assert decontaminate.drop_contaminated(documents, benchmark.limit(0)).count() == 4
    assert decontaminate.drop_contaminated(documents.limit(0), benchmark).count() == 0


def test_cutting_takes_out_marked_words():
    assert decontaminate.cut_contaminated("A b, c d. E", [1, 3]) == "A \n d. E"
    assert decontaminate.cut_contaminated(None, []) is None
