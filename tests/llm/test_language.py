"""Language identification: held-out accuracy and odd inputs."""

from pyspark.sql import functions as F

import corpus_pipeline
from lakeloom.llm import jobs, language
from lakeloom.session import read_table


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = jobs.document_languages(spark, folder).where("held_out and lang_pred != 'und'")
    rows = found.join(read_table(spark, folder, "documents").where("lang is not null"), "doc_id")
    right, count = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 100 and right >= 0.97


def test_odd_texts_and_clashing_columns(spark):
    learn = spark.createDataFrame(
        [("the cat and the dog are here with us today", "en"), ("der Hund und die Katze sind heute bei uns", "de"),
         ("el perro y el gato están aquí con nosotros", "es"), ("こんにちは世界", "ja"), (None, "en"), ("123", "de"), ("x", None)],
        "text string, lang string")
    model = language.fit_language_model(learn)
    assert model.members["germanic"] == ["de", "en"] and model.families == ["germanic", "ja", "romance"]
    rows = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "12 %", "c"), (4, "the dog and the cat " * 20_000, "d"),
                                  (4, "the dog and the cat " * 20_000, "d")], "doc_id long, text string, score string")
    found = language.identify_languages(rows, model).collect()
    assert sorted((row.doc_id, row.lang_pred) for row in found) == [
        (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert all(0 <= row.score <= 1 for row in found)
    assert language.keep_languages(rows, model).columns == rows.columns
    assert language.keep_languages(rows, model).count() == 2
    assert language.keep_languages(rows, model, ["de"]).count() == 0
    assert language.identify_languages(rows.limit(0), model).count() == 0
    assert language.fit_language_model(learn.limit(0)) is None
    assert {row.lang_pred for row in language.identify_languages(rows, None).collect()} == {"und"}


def test_texts_stay_when_no_document_has_a_label(spark):
    rows = spark.createDataFrame([(1, "the cat", None), (2, "der Hund", None), (3, "12 %", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, rows, "")
    assert kept.columns == rows.columns and sorted(row.doc_id for row in kept.collect()) == [1, 2]


def test_copies_of_a_text_count_once(spark):
    german = [(f"der Hund und die Katze Nummer {'abcdefghijklmnopqrst'[number]}", "de") for number in range(20)]
    rows = spark.createDataFrame([*german, ("the cat and the dog are here with us today", "en")], "text string, lang string")
    copied = spark.range(50_000).select(F.lit("das ist ein Text mit vielen Kopien").alias("text"), F.lit("de").alias("lang"))
    once = language.fit_language_model(rows.unionByName(copied.limit(1)), 10)
    model = language.fit_language_model(rows.unionByName(copied), 10)
    assert model.members == once.members == {"germanic": ["de", "en"]}
    assert (model.family_weights == once.family_weights).all()
    assert all((model.pair_weights[pair] == weights).all() for pair, weights in once.pair_weights.items())
