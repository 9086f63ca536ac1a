"""The training-data operators applied to whole tables of a data folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import (chat, decontaminate, html_text, language, lexical_search, neighbours, packing, pii,
                          repeats, similar_sets, simhash, url_filter, whitening)
from lakeloom.session import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pseudonym_key() -> str:
    """The secret in ``PSEUDONYM_KEY``; without one, a new secret that is forgotten after the run.

    Pseudonyms of different runs are linked only if both used the same key.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def language_model(documents: DataFrame) -> language.LanguageModel | None:
    """A model fitted on labelled documents outside the held-out fifth."""
    return language.fit_language_model(documents.where(~held_out()))


def held_out():
    """True for the fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    documents = read_table(spark, data_dir, "documents")
    rows = documents.select("doc_id", held_out().alias("held_out"), "text")
    return language.identify_languages(rows, language_model(documents)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    return decontaminate.contamination_report(read_table(spark, data_dir, "documents"),
                                              read_table(spark, data_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for the personal data in their texts."""
    return pii.pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents laid out in training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal texts that each document belongs to."""
    return similar_sets.similar_components(read_table(spark, data_dir, "documents"))


URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be crawled."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def perspective_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    return repeats.repeat_report(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on up to 16 leading components of unit variance, one row for each."""
    rows = whitening.on_grid(read_table(spark, data_dir, "embeddings"))
    model = whitening.fit_whitening(rows)
    if model is None:
        return rows.selectExpr("vec_id", "1 AS component", "0L AS n", "0L AS deviation", "0D AS whitened",
                               "0D AS explained", "0D AS identity_error").limit(0)
    sums = F.array(*(F.lit(int(value)) for value in model.sums)).cast("array<long>")
    # Null where the exact sum of squares exceeds a long.
    apart = F.zip_with("steps", sums, lambda step, total: step * F.lit(model.n).cast("long") - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, one: F.try_add(total, F.try_multiply(one, one)))
    explained = F.array(*(F.lit(float(value / model.variance)) for value in model.eigenvalues))
    return whitening.whiten(rows, model).select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
