"""Language identification in two steps: language family first, then the language.

A one-against-rest linear model picks the family; inside a family of several languages,
one linear support vector machine per pair of languages votes. Both read the frequencies
of hashed character 1- to 4-grams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 13
SLICE_CHARS = 1 << 18
UNDETERMINED = "und"

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def text_features(text: str) -> np.ndarray:
    """Unit vector of hashed character n-gram frequencies; anything but letters is a gap."""
    counts = np.zeros(FEATURES, dtype=np.float64)
    for at in range(0, len(text), SLICE_CHARS):
        piece = text[max(0, at - 3):at + SLICE_CHARS].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where((codes < 97) | ((codes > 122) & (codes < 170)), 32, codes)
        grams = codes * np.uint32(2654435761)
        for size in range(1, 5):
            if size > 1:
                grams = (grams[:-1] * np.uint32(0x01000193)) ^ (codes[size - 1:] * np.uint32(0x85EBCA6B))
            buckets = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(19)
            counts += np.bincount(buckets, minlength=FEATURES)
    scaled = np.sqrt(counts)
    return (scaled / (np.linalg.norm(scaled) or 1.0)).astype(np.float32)


def fit_linear_svm(rows: np.ndarray, positive: np.ndarray, steps: int = 200,
                   penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias (last entry) of a linear SVM with squared hinge loss.

    The last column of ``rows`` is all ones. Both classes weigh the same, however many rows
    each has.
    """
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = np.zeros(rows.shape[1], dtype=np.float32)
    ahead, step = weights.copy(), np.float32(1 / (2 * 2.0 + penalty))  # squared norm of a row is 2
    for number in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        gradient = np.float32(penalty) * ahead - 2 * rows.T @ (share * slack * sign)
        following = ahead - step * gradient
        ahead = following + np.float32(number / (number + 3)) * (following - weights)
        weights = following
    return weights


@dataclass
class LanguageModel:
    """Family weights (one row each) and, by family, weights for each pair of languages."""

    families: list[str]
    members: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, features: np.ndarray) -> tuple[str, float]:
        """The language and a confidence from 0 to 1."""
        row = np.append(features, 1.0)
        margins = 4 * (self.family_weights @ row)
        chances = np.exp(margins - margins.max())
        chances /= chances.sum()
        family = self.families[int(chances.argmax())]
        names = self.members[family]
        votes = {name: [0, 0.0] for name in names}
        for (first, second), weights in self.pair_weights.items():
            if first in votes and second in votes:
                chance = 1 / (1 + np.exp(-4 * float(weights @ row)))
                votes[first][0] += chance >= 0.5
                votes[second][0] += chance < 0.5
                votes[first][1] += chance
                votes[second][1] += 1 - chance
        best = max(names, key=lambda name: (*votes[name], name))
        inside = votes[best][1] / (len(names) - 1) if len(names) > 1 else 1.0
        return best, float(min(1.0, max(0.0, chances.max() * inside)))


def fit_language_model(labelled: DataFrame, rows_per_language: int = 400) -> LanguageModel | None:
    """Fit on at most ``rows_per_language`` different labelled texts of each language.

    ``labelled`` has ``text`` and ``lang``; rows without either, or without a letter, are
    left out, and copies of a text count once. The texts are the ones with the smallest
    hashes, so the choice does not depend on the order of rows. Returns None when nothing
    is labelled.
    """
    usable = labelled.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn(
        "_hash", F.xxhash64("text"))
    cuts = {row.lang: row["count"] for row in usable.select("lang", "_hash").distinct().groupBy("lang").count().collect()}
    if not cuts:
        return None
    # A hash threshold per language takes a little more than needed; the sort trims it.
    keep = F.lit(False)
    for language, count in cuts.items():
        share = min(1.0, (rows_per_language + 8 * rows_per_language ** 0.5 + 20) / count)
        keep = keep | ((F.col("lang") == language)
                       & (F.pmod("_hash", F.lit(1 << 30)) < int(share * (1 << 30))))

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[tuple[str, int]] = set()
        for batch in batches:
            names = list(zip(batch["lang"], batch["_hash"]))
            batch = batch[np.array([name not in seen for name in names], dtype=bool)].drop_duplicates(["lang", "_hash"])
            seen.update(names)
            yield pd.DataFrame({"lang": batch["lang"], "hash": batch["_hash"],
                                "features": [text_features(text).astype(np.float16).tobytes()
                                             for text in batch["text"]]})

    sample = usable.where(keep).mapInPandas(featurise, "lang string, hash long, features binary").dropDuplicates(
        ["lang", "hash"]).collect()
    places: dict[str, list[int]] = {}
    for place in sorted(range(len(sample)), key=lambda place: (sample[place].hash, sample[place].lang)):
        if len(places.setdefault(sample[place].lang, [])) < rows_per_language:
            places[sample[place].lang].append(place)
    languages = sorted(places)
    labels = np.repeat(languages, [len(places[name]) for name in languages])
    rows = np.ones((len(labels), FEATURES + 1), dtype=np.float32)
    for number, place in enumerate(place for name in languages for place in places[name]):
        rows[number, :-1] = np.frombuffer(sample[place].features, dtype=np.float16)
    del sample  # the driver holds the features once
    family_labels = np.array([family_of(name) for name in labels])
    families = sorted(set(family_labels))
    members = {family: [n for n in languages if family_of(n) == family] for family in families}
    model = LanguageModel(families, members, np.array(
        [fit_linear_svm(rows, family_labels == family) for family in families]))
    for names in members.values():
        for place, first in enumerate(names):
            for second in names[place + 1:]:
                pair = (labels == first) | (labels == second)
                model.pair_weights[first, second] = fit_linear_svm(rows[pair], labels[pair] == first)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``documents``, then ``lang_pred`` and ``score`` from 0 to 1.

    Only ``text`` is read for a prediction. A null text or one without a letter is ``und``
    with score 0, as is every text when there is no model. Input columns named
    ``lang_pred`` or ``score`` are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        found = [(UNDETERMINED, 0.0) if text is None or known is None
                 else known.predict(text_features(text)) for text in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    # Called nondeterministic so that a filter on the result doesn't predict a second time.
    return (documents.withColumn("_found", predict.asNondeterministic()(lettered))
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")})
            .drop("_found"))


def keep_languages(documents: DataFrame, model: LanguageModel | None,
                   languages: list[str] | None = None) -> DataFrame:
    """``documents`` in one of ``languages`` (default: in any), with ``lang`` set to what was found.

    Texts in no language, null or without a letter, go. Without a model any text with a letter
    may be in a language, so such texts stay as they are.
    """
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    rows = documents.select(F.struct("*").alias("document"), "text")
    named = identify_languages(rows, model)
    wanted = F.col("lang_pred") != UNDETERMINED if languages is None else F.col("lang_pred").isin(languages)
    found = named.where(wanted).select("document.*", F.col("lang_pred").alias("_found"))
    return found.withColumn("lang", F.col("_found")).select(documents.columns)
