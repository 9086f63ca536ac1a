"""The whole pipeline on a small corpus that is made up for this test."""

import random

import corpus_pipeline

WORDS = {"en": "the of and to in is that was for with his they this have from".split(),
         "de": "der die und das nicht ist ein mit sich auf den wird von eine auch".split()}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_corpus():
    rng = random.Random(6)

    def text(lang, count=60):
        return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "a", "b", "xy"]) for _ in range(count))

    docs = {number: (text("en" if number % 2 else "de"), "en" if number % 2 else "de") for number in range(60)}
    passage = text("en", 12)
    docs |= {100: (docs[1][0], None), 101: (docs[2][0].upper(), None), 102: (None, None), 103: ("12 %", "en"),
             104: (text("en") + " " + passage + " " + text("en"), None), 105: (text("en") + " mail bob@x.example", None)}
    rows = [(number, words, lang, "web", 0) for number, (words, lang) in docs.items()]
    return rows, [(7, passage), (8, "too short")], docs


def run(spark, folder, rows, benchmark, monkeypatch, languages=None):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", languages)
    kept = {}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), COLUMNS)
        kept[name] = {row.doc_id: row for row in docs.collect()}
    return kept, corpus_pipeline.run(spark, folder)


def test_each_stage_drops_what_it_should(spark, scratch, monkeypatch):
    rows, benchmark, docs = made_up_corpus()
    kept, packed = run(spark, scratch, rows, benchmark, monkeypatch)
    assert docs.keys() - kept["language"].keys() == {102, 103}
    assert {kept["language"][number].lang for number in (1, 100, 104)} == {"en"} and kept["language"][101].lang == "de"
    assert kept["language"].keys() - kept["near_duplicates"].keys() == {100, 101}
    assert kept["near_duplicates"].keys() - kept["benchmark"].keys() == {104}
    assert kept["personal_data"].keys() == kept["benchmark"].keys()
    assert {number for number, row in kept["personal_data"].items() if row.text != docs[number][0]} == {105}
    assert {row.doc_id for row in packed.collect()} == kept["personal_data"].keys()


def test_only_wanted_languages_stay(spark, scratch, monkeypatch):
    rows, benchmark, docs = made_up_corpus()
    kept, packed = run(spark, scratch, rows, benchmark, monkeypatch, ["en"])
    english = {number for number in range(60) if number % 2}
    assert kept["language"].keys() == english | {100, 104, 105}
    assert {row.doc_id for row in packed.collect()} == english | {105}


def test_an_empty_corpus_gives_no_sequences(spark, scratch, monkeypatch):
    _, packed = run(spark, scratch, [], [], monkeypatch)
    assert packed.count() == 0
