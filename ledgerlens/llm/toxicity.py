"""Toxicity scores by logistic regression on hashed words, pairs and skip-pairs.

The weights are learned one document at a time by follow-the-regularised-leader:
every weight has a learning rate of its own, which falls with the gradients that
it has seen, and stays at zero until the evidence for it outweighs a fixed
threshold. A few thousand weights are left, so every task gets them all.

Texts are lower-cased and split at blanks and ASCII punctuation. A null or empty
text has no words and gets the score that follows from the intercept alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import hashed_fold, with_columns
from .staging import stage

# Weights, one of which is kept for the intercept.
BITS = 22
INTERCEPT = 0
# Documents of each label to learn from, as expected from a choice by hash.
SAMPLE = 5000
PASSES = 20
# Learning rate, its delay, and the evidence that a weight needs.
RATE, DELAY, SPARSITY = 10.0, 1.0, 4.0

_BLANKS = bytes(c if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def word_features(text: str | None) -> np.ndarray:
    """Hashed words, pairs of neighbours and pairs with one word between, each
    as often as it occurs."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_BLANKS).split()
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    found = [codes * _MIX[0]]
    for gap in (1, 2):
        found.append((codes[:-gap] * _MIX[gap] + codes[gap:]) * _MIX[0])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32)


def _weights(evidence: np.ndarray, squares: np.ndarray) -> np.ndarray:
    beyond = np.sign(evidence) * np.maximum(np.abs(evidence) - SPARSITY, 0)
    return -beyond * RATE / (DELAY + np.sqrt(squares))


def _chance(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn from documents as they come; give the weights that aren't zero."""
    evidence, squares = np.zeros(2 ** BITS), np.zeros(2 ** BITS)
    for batch in batches:
        lists = batch.column("features")
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        for start, end, toxic in zip(ends, ends[1:], batch.column("toxic").to_pylist()):
            at = values[start:end]
            seen, weights = squares[at], _weights(evidence[at], squares[at])
            gradient = _chance(weights.sum()) - toxic
            squares[at] = seen + gradient ** 2
            evidence[at] += gradient - (np.sqrt(squares[at]) - np.sqrt(seen)) / RATE * weights
    weights = _weights(evidence, squares)
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["feature", "weight"])


def learned(examples: DataFrame, text: str = "text", label: str = "toxic") -> dict[int, float]:
    """The weights learned from ``examples``, whose label is 0 or 1.

    One task reads the examples in a fixed order, as a stream, once for each pass.
    Equal texts with equal labels count once; rows without text or label don't.
    """
    def prepare(column: pa.Array) -> list[pa.Array]:
        # The intercept is a feature of every document.
        return [pa.array([np.union1d(word_features(t), INTERCEPT).astype(np.int32) for t in column.to_pylist()],
                         pa.list_(pa.int32()))]

    rows = examples.filter(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    rows = with_columns(rows, "text", "features array<int>", prepare, drop_source=True).distinct()
    once = stage(rows.withColumn("turn", F.xxhash64("features", "toxic")).repartition(1)
                 .sortWithinPartitions("turn").drop("turn"), "examples")
    found = reduce(DataFrame.union, [once] * PASSES).coalesce(1).mapInArrow(_fit, "feature long, weight double")
    return {r["feature"]: r["weight"] for r in found.collect()}


def scorer(weights: dict[int, float]) -> Callable[[str | None], float]:
    """A function from a text to the chance that it is toxic."""
    table = np.zeros(2 ** BITS)
    table[list(weights)] = list(weights.values())

    def score(text: str | None) -> float:
        features = word_features(text)
        counted = np.union1d(features[table[features] != 0], INTERCEPT).astype(np.int64)
        return _chance(table[counted].sum())

    return score


def scored(docs: DataFrame, weights: dict[int, float], text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that the text is toxic."""
    made = []

    def compute(column: pa.Array) -> list[pa.Array]:
        if not made:
            made.append(scorer(weights))
        return [pa.array([made[0](t) for t in column.to_pylist()], pa.float64())]

    return with_columns(docs, text, "score double", compute)


def sampled(labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """Distinct rows of ``labels`` (``doc_id``, ``toxic``), about ``size`` of each
    label at most, chosen by a hash of the id."""
    counts = {r["toxic"]: r["count"] for r in labels.filter("toxic in (0, 1)").groupBy("toxic").count().collect()}
    chosen = F.lit(False)
    for toxic, count in counts.items():
        place = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(2 ** 32)) / 2 ** 32
        chosen = chosen | ((F.col("toxic") == toxic) & (place < size / count))
    return labels.filter(chosen).distinct()


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from two thirds of the labelled
    ones; from a score of 0.7, a document counts as toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    known = sampled(labels.filter(F.col("doc_id").isNotNull() & (hashed_fold("doc_id", 3) != 1)))
    weights = learned(docs.join(F.broadcast(known), "doc_id"))  # twice SAMPLE ids, so texts stay where they are
    return scored(docs, weights).select(
        "doc_id", (hashed_fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
