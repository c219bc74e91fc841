"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of hashed letter trigrams, scaled to length 1.
Each language has several centroids, found by clustering a bounded sample of
labelled texts, so that one language may hold unlike kinds of text. A text
takes the language of the centroid with the greatest cosine. It is rejected
if that cosine is far below what the centroid's own training texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrow import hashed_fold, with_columns
from .staging import stage

UNDETERMINED = "und"
DIMENSIONS = 1 << 13
_LETTER = regex.compile(r"\p{L}")
# Letters of any script keep their UTF-8 bytes; ASCII digits, signs and
# white space all become blanks.
_BLANKED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)
_BLOCK = 1 << 20
# Distinct trigrams from which a text's cosine no longer grows with its length.
_LONG_ENOUGH = 400


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed byte trigrams, case ignored."""
    codes = _BLANKED[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
    counts = np.zeros(DIMENSIONS)
    for at in range(0, len(codes) - 2, _BLOCK):
        c = codes[at:at + _BLOCK + 2]
        mixed = (c[:-2] * np.uint32(65536) + c[1:-1] * np.uint32(256) + c[2:]) * np.uint32(2654435761)
        inner = c[1:-1] != 32
        counts += np.bincount(mixed[inner] >> np.uint32(19), minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each) with their languages, inverse document
    frequencies, and the least cosine that each centroid accepts."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine from 0 to 1, and whether the text is rejected.

        Null and text without a letter are undetermined and rejected. A model
        without languages rejects nothing else. The cosine of a short text is
        low by nature, about as the root of its number of trigrams, and so is
        the cosine asked of it.
        """
        if not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        counts = trigram_counts(text)
        cosines = self.centroids @ _unit(np.log1p(counts) * self.idf)
        best = int(cosines.argmax())
        least = self.least[best] * min(1.0, np.count_nonzero(counts) / _LONG_ENOUGH) ** 0.5
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < least)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out first centroids: centroids, and the
    centroid of each vector."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else centroids[i]
                                    for i in range(len(centroids))]))
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def fit(docs: DataFrame, *, text: str = "text", label: str = "lang", key: str = "doc_id", per_language: int = 400,
        centroids: int = 4, slack: float = 0.4) -> LanguageModel:
    """Learn from at most ``per_language`` labelled texts of each language,
    chosen by a hash of their key. Rows that share a language and a key count once.

    ``slack`` is the part of a centroid's low cosine (that of its hundredth
    part of least typical texts) that a text must reach to be accepted.
    """
    labelled = docs.filter(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(label).alias("lang"), F.col(text).alias("text"), key)
    # Hashes spread evenly, so nearly all keys of a large language can be left out
    # before the rest of them meet in one task.
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(key).alias("keys"))
    place = F.xxhash64(key)
    low = place.cast("double") / 2.0 ** 64 + 0.5 <= 4.0 * per_language / F.col("keys")
    order = Window.partitionBy("lang").orderBy(place, key)
    picked = (labelled.select("lang", key).join(F.broadcast(sizes), "lang").filter(low).select("lang", key).distinct()
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
              .select("lang", key))
    # The keys are few by their bound, so the texts needn't be shuffled. A key that
    # repeats gives one text.
    sample = stage(labelled.join(F.broadcast(picked), ["lang", key]).groupBy("lang", key).agg(
        F.min("text").alias("text")), "labelled_sample")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(DIMENSIONS), 0
        for batch in batches:
            for value in batch["text"]:
                seen += trigram_counts(value) > 0
                n += 1
        yield pd.DataFrame({"seen": [seen.tolist()], "n": [n]})

    parts = sample.select("text").mapInPandas(frequencies, "seen array<double>, n long").collect()
    total = sum(p["n"] for p in parts)
    idf = np.log((1 + total) / (1 + sum((np.array(p["seen"]) for p in parts), np.zeros(DIMENSIONS)))) + 0.1

    def clustered(group: pd.DataFrame) -> pd.DataFrame:
        vectors = _unit(np.stack([np.log1p(trigram_counts(t)) * idf for t in group.sort_values(key)["text"]]))
        found, own = _cluster(vectors, centroids)
        cosines = np.einsum("ij,ij->i", vectors, found[own])
        floor = np.quantile(cosines, 0.01)
        least = [slack * min(floor, np.quantile(cosines[own == i], 0.01)) if (own == i).any() else slack * floor
                 for i in range(len(found))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(found), "least": least})

    rows = sorted(sample.groupBy("lang").applyInPandas(clustered, "lang string, centroid array<double>, least double")
                  .collect())
    return LanguageModel([r["lang"] for r in rows], np.array([r["centroid"] for r in rows]).reshape(-1, DIMENSIONS),
                         np.array([r["least"] for r in rows]), idf)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", *, drop_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [shared.value.predict(t) for t in column.to_pylist()]
        return [pa.array([f[i] for f in found], kind)
                for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]

    return with_columns(docs, text, "lang_pred string, score double, rejected boolean", compute,
                        drop_source=drop_text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    Documents of the fourth quarter are marked ``held_out``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fold = hashed_fold("doc_id", 4)
    model = fit(docs.filter(fold != 2))
    return identify(docs.select("doc_id", (fold == 2).alias("held_out"), "text"), model, drop_text=True)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with their own columns."""
    model = fit(docs)
    judged = identify(docs.select(F.struct("*").alias("row"), "text"), model, drop_text=True)
    return judged.filter(~F.col("rejected")).select("row.*")
