"""The Pitman-Yor model against its own definition: probabilities that sum to one,
and a plain sampler that seats one customer after another. All texts are made up."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import language_model as lm

D, S = lm.DISCOUNT, lm.STRENGTH
WORDS = [f"w{i}" for i in range(30)]


def corpus(n, seed):
    """Texts in which each word is mostly followed by one of three others."""
    own, out = random.Random(seed), []
    for _ in range(n):
        word, text = own.choice(WORDS), []
        for _ in range(own.randint(3, 15)):
            text.append(word)
            word = WORDS[(WORDS.index(word) * 7 + own.randint(1, 3)) % 30] if own.random() < 0.9 else own.choice(WORDS)
        out.append(" ".join(text))
    return out


def plain_chances(texts, seed, sweeps=30):
    """Averaged predictive probabilities by seating customers one by one."""
    own, counts = random.Random(seed), defaultdict(Counter)
    for text in texts:
        before = None
        for w in [*text.split(), "\n"]:
            counts[before][w] += 1
            before = w
    vocabulary = {w for c in counts.values() for w in c}
    tables = {(c, w): 1 for c in counts for w in counts[c]}
    above = dict.fromkeys(vocabulary, 1)
    total = Counter()

    def seat(customers, weight):
        t = 1
        for i in range(1, customers):
            t += own.random() < weight / (weight + i - D * t)
        return t

    for sweep in range(sweeps):
        below = Counter()
        for (_, w), t in tables.items():
            below[w] += t
        new = (S + D * sum(above.values())) / (len(vocabulary) + 1)
        base = {w: (below[w] - D * above[w] + new) / (S + sum(below.values())) for w in vocabulary}
        occupied = Counter()
        for (c, _), t in tables.items():
            occupied[c] += t
        if sweep >= sweeps // 2:
            for c in counts:
                for w in vocabulary:
                    total[c, w] += (max(0, counts[c][w] - D * tables.get((c, w), 0)) + (S + D * occupied[c]) * base[w]) / (
                        S + sum(counts[c].values())) / (sweeps - sweeps // 2)
        tables = {(c, w): seat(counts[c][w], (S + D * (occupied[c] - t)) * base[w]) for (c, w), t in tables.items()}
        below = Counter()
        for (_, w), t in tables.items():
            below[w] += t
        above = {w: seat(below[w], new) for w in vocabulary}
    return total


def scores(spark, train, held, **options):
    rows = [(i, t, False) for i, t in enumerate(train)] + [(10_000 + i, t, True) for i, t in enumerate(held)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    return {r["doc_id"]: r for r in lm.scored(table, "held", **options).collect()}


def test_probabilities_of_a_context_sum_to_one():
    own = np.random.default_rng(3)
    words, contexts = np.arange(1, 21, dtype=np.uint64) * np.uint64(977), np.arange(6, dtype=np.uint64)
    hashes, before = np.repeat(words, 6), np.tile(contexts, 20)
    dishes = lm.Dishes.merged([{"hashes": hashes, "contexts": before, "counts": own.poisson(3, 120) * (own.random(120) < 0.6)}])
    for sweep in range(4):
        parent = lm.Parent(int(dishes.tables.sum()), int(dishes.above.sum()), len(dishes.words), int(dishes.counts.sum()))
        sums = dishes.sums()
        seating = lm.Seating(dishes, sums["size"], sums["occupied"], parent)
        for c in contexts:
            every = np.append(dishes.words, np.uint64(5))  # and an unknown word
            assert abs(seating.chances(lm.located(dishes, every, np.full(len(every), c))).sum() - 1) < 1e-9
        dishes.sweep(sums["occupied"], parent, own)


def test_scores_match_a_sampler_that_seats_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(lm, "_BUCKET_BYTES", 1500)
    train, held = corpus(300, 2), corpus(40, 9)
    runs = [plain_chances(train, seed) for seed in range(3)]

    def plain(text, chances):
        tokens = [None, *text.split(), "\n"]
        return sum(np.log10(chances[pair]) for pair in zip(tokens, tokens[1:]))

    found = scores(spark, train, held, sweeps=4, samples=4)
    for i, text in enumerate(held):
        several = [plain(text, r) for r in runs]
        assert abs(found[10_000 + i]["score"] - np.mean(several)) < 0.02 * abs(np.mean(several)) + 3 * np.std(several)
    # The word before tells much more than word frequencies.
    assert sum(found[10_000 + i]["score"] for i in range(40)) > 0.8 * sum(found[10_000 + i]["base_score"] for i in range(40))


def test_repeated_rows_and_very_long_texts(spark):
    table = spark.createDataFrame([(1, "a b " * 100_000, False), (2, "a b", True), (2, "a b", True), (None, None, True)],
                                  "doc_id long, text string, held boolean")
    out = lm.scored(table, "held").select("doc_id", "n_tokens", F.round("score", 6).alias("score")).collect()
    assert sorted((r["n_tokens"] for r in out)) == [1, 3, 3, 200_001]
    assert len({r["score"] for r in out if r["doc_id"] == 2}) == 1
