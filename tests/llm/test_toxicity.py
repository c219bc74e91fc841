"""Toxicity scores: held-out accuracy and odd rows. All texts are made up for
the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import toxicity

SCHEMA = "doc_id long, text string, score string, toxic int"
rng = random.Random(3)
WORDS = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(1500)]


def text(i, toxic):
    own = random.Random(i)
    words = own.choices(WORDS, k=own.randint(5, 90))
    if toxic:
        # "grumbol" is an insult; "dark" and "zedded" are harmless apart from each other.
        words[own.randrange(len(words)):1] = own.choice([["Grumbol,"], ["dark", "zedded"], ["grumbol!"]])
    else:
        words.insert(own.randrange(len(words)), own.choice(["dark", "zedded", ""]))
    return " ".join(words)


@pytest.fixture(scope="module")
def weights(spark):
    rows = [(i, text(i, i % 3 == 0), None, int(i % 3 == 0)) for i in range(900)]
    odd = [(1, None, None, 1), (2, "", None, 0), (None, "x" * 100_000, None, None), (3, "word", None, 7)]
    return toxicity.learned(spark.createDataFrame(rows + rows[:50] + odd, SCHEMA))


def test_held_out_texts_are_told_apart(spark, weights):
    rows = [(i, text(i, i % 3 == 0), "clash", None) for i in range(5000, 5600)]
    out = toxicity.scored(spark.createDataFrame(rows, SCHEMA), weights)
    assert sorted(out.columns) == ["doc_id", "score", "text", "toxic"]
    verdicts = {r["doc_id"]: r["score"] >= 0.7 for r in out.collect()}
    toxic = [v for i, v in verdicts.items() if i % 3 == 0]
    assert np.mean(toxic) > 0.9
    assert np.mean([v for i, v in verdicts.items() if i % 3]) < 0.02


def test_weights_are_few(weights):
    assert 0 < len(weights) < 600


def test_odd_texts_have_scores(spark, weights):
    odd = spark.createDataFrame([(1, None, None, None), (None, "", None, None), (1, "word " * 200_000, None, None)], SCHEMA)
    scores = [r["score"] for r in toxicity.scored(odd, weights).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_pairs_and_skip_pairs_are_features():
    both, far = toxicity.word_features("a b c"), toxicity.word_features("a x c")
    assert len(both) == 6 and len(set(both) & set(far)) == 3


def test_sample_is_bounded_and_covers_each_label(spark):
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 100 == 0).cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in toxicity.sampled(labels, 1000).groupBy("toxic").count().collect()}
    assert counts[1] == 200 and 850 < counts[0] < 1150


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity.document_toxicity(spark, str(tmp_path)).collect() == []
