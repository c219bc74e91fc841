"""Whitening against plain linear algebra, and odd rows."""

import math
from fractions import Fraction

import numpy as np
import pytest

from ledgerlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def vectors(count, size, seed=1):
    own = np.random.default_rng(seed)
    return (own.normal(size=(count, size)) * np.linspace(3, 0.2, size)).astype(np.float32)


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash")
                                  for i, v in rows], SCHEMA)


def by_key(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["vec_id"], {})[r["component"]] = r
    return out


def test_matches_plain_linear_algebra(spark):
    x = vectors(300, 20)
    odd = [(900, x[0]), (901, None), (902, [*x[1][:19], None]), (903, [*x[1][:19], math.inf]),
           (904, [*x[1][:19], math.nan]), (905, x[1][:7]), (906, [])]
    got = by_key(whitening.whitened(frame(spark, [*enumerate(x), *odd]), "vec_id", "embedding"))
    units = np.floor(x.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(units, axis=0)
    count, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / count)
    assert set(got) == {*range(300), 900} and all(set(v) == {*range(1, 17)} for v in got.values())
    for i, row in enumerate(units):
        for k, r in got[i].items():
            assert (r["n"], r["deviation"]) == (count, sum(int(d) ** 2 for d in count * row - sums))
            plain = (row - sums / count) @ directions[:, -k] / math.sqrt(values[-k])
            sign = np.sign(plain * r["whitened"])
            assert abs(plain - sign * r["whitened"]) < 1e-8
            assert abs(r["explained"] - values[-k] / values.sum()) < 1e-10 and r["identity_error"] < 1e-9


@pytest.mark.parametrize("size", [1, 2, 5, 9])
def test_polynomial_and_roots(spark, size):
    a = np.random.default_rng(size).integers(-50, 50, (size + 3, size))
    matrix = (a.T @ a).tolist()
    found = whitening.characteristic_polynomial(spark, matrix)
    assert np.allclose(np.array(found, float), np.poly(np.array(matrix)), rtol=1e-8)
    roots = [float(r) for r, m in whitening.greatest_roots(found, size) for _ in range(m)]
    assert np.allclose(roots, np.linalg.eigvalsh(np.array(matrix))[::-1])


def test_equal_and_near_eigenvalues():
    # (x - 5)^3 (x - 2) x^2, and roots that differ in the thirtieth digit.
    assert [(round(r, 20), m) for r, m in whitening.greatest_roots([1, -17, 105, -275, 250, 0, 0], 4)] == [(5, 3), (2, 1)]
    big = 10 ** 30
    close = whitening.greatest_roots([1, -(2 * big + 1), big * (big + 1)], 2)
    assert [round(r) for r, _ in close] == [big + 1, big]
    basis = np.array(whitening.eigenvectors([[5, 0, 0], [0, 5, 0], [0, 0, 2]], Fraction(5), 2))
    assert np.allclose(basis @ basis.T, np.eye(2)) and np.allclose(basis[:, 2], 0)


def test_few_repeated_or_no_vectors(spark):
    assert whitening.whitened(frame(spark, []), "vec_id", "embedding").collect() == []
    same = frame(spark, [(i, [1.0, 2.0]) for i in range(5)])
    assert whitening.whitened(same, "vec_id", "embedding").collect() == []
    line = by_key(whitening.whitened(frame(spark, [(1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [3.0, 3.0])]), "vec_id", "embedding"))
    assert {k: {c: round(abs(r["whitened"]), 9) for c, r in v.items()} for k, v in line.items()} == {1: {1: 1}, 2: {1: 1}}


def test_very_large_entries(spark):
    out = by_key(whitening.whitened(frame(spark, [(1, [1e15, 0.0]), (2, [0.0, 0.0]), (3, [0.0, 1.0])]), "vec_id", "embedding"))
    assert len(out) == 3 and out[1][1]["deviation"] is None and out[1][1]["identity_error"] < 1e-6
