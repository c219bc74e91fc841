"""Whitening of embeddings along exactly computed principal components.

Entries become whole numbers, so the scatter matrix of all distinct vectors is a
matrix of integers without rounding. Its characteristic polynomial is computed
modulo many primes, each in a task of its own, and put together by the Chinese
remainder theorem. The roots, all real, are isolated by counting sign changes
and refined to many digits. Inverse iteration in the same precision gives the
components, so even eigenvalues close to each other keep their own directions.

Only matrices and polynomials reach the driver, whose size depends on the number
of dimensions alone.

Rows whose vector is null, or has a null, infinite or undefined entry, are left
out, as are vectors of another length than most. Components without variance
can't be whitened and give no rows; so an empty table or a single distinct vector
gives none. Equal eigenvalues share a space, in which the directions are free.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import stage

# An entry c becomes the whole number floor(STEPS * c).
STEPS = 64
# Decimal digits of the roots.
DIGITS = 40
# Totals beyond a long travel in two parts.
_PART = 2 ** 62
_EXACT = 2 ** 20


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` with ``units``, the vector in whole steps."""
    entry = F.col(vector)
    valid = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.filter(entry.isNotNull() & valid).withColumn(
        "units", F.transform(entry, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding, as Python integers."""
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for at in range(0, len(x), 4096):
        part = x[at:at + 4096]
        if np.abs(part).max() < _EXACT:  # sums stay below 2 ** 53
            total += (part.T.astype(float) @ part).astype(np.int64).astype(object)
        else:
            total += part.T.astype(object) @ part.astype(object)
    return total


@dataclass
class Scatter:
    """``count`` distinct vectors, their ``sums``, and ``matrix``: count squared
    times the covariance."""

    count: int
    sums: list[int]
    matrix: list[list[int]]


def scatter(distinct: DataFrame, size: int) -> Scatter:
    """Exact sums over all rows of ``units``; tasks send one matrix each."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sums are those of a vector with 1 put before its entries.
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = _matrix(batch.column(0), size)
            if len(x):
                total += _products(np.column_stack([np.ones(len(x), np.int64), x]))
        rows, columns = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(columns, pa.int32()),
             *[pa.array([Decimal(part) for part in parts], pa.decimal128(38, 0))
               for parts in zip(*[divmod(int(v), _PART) for v in total[rows, columns]])]], names=["i", "j", "high", "low"])

    sums = np.zeros((size + 1, size + 1), object)
    for r in (distinct.select("units").mapInArrow(partial, "i int, j int, high decimal(38,0), low decimal(38,0)")
              .groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()):
        sums[r["i"], r["j"]] = sums[r["j"], r["i"]] = int(r["high"]) * _PART + int(r["low"])
    matrix = sums[0, 0] * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    return Scatter(int(sums[0, 0]), list(sums[0, 1:]), matrix.tolist())


def _primes(product: int) -> list[int]:
    """Primes below 2 ** 31, whose product exceeds ``product``."""
    small = np.ones(46_342, bool)
    small[:2] = False
    for i in range(2, 216):
        if small[i]:
            small[i * i::i] = False
    divisors = np.flatnonzero(small)
    found, reached, candidate = [], 1, 2 ** 31 - 1
    while reached <= product:
        if (candidate % divisors).all():
            found.append(candidate)
            reached *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: list[list[int]], prime: int) -> list[int]:
    """The characteristic polynomial modulo a prime, highest power first, by
    reduction to Hessenberg form."""
    a = np.array([[v % prime for v in row] for row in matrix], np.int64)
    size = len(a)
    for k in range(size - 2):
        below = np.flatnonzero(a[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        a[[k + 1, pivot]] = a[[pivot, k + 1]]
        a[:, [k + 1, pivot]] = a[:, [pivot, k + 1]]
        factors = a[k + 2:, k] * pow(int(a[k + 1, k]), -1, prime) % prime
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[k + 1] % prime) % prime
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    # Polynomials of the leading blocks, lowest power first.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - a[k, k] * found[k]) % prime
        chain = 1
        for i in range(k - 1, -1, -1):
            chain = chain * int(a[i + 1, i]) % prime
            found[k + 1] = (found[k + 1] - chain * int(a[i, k]) % prime * found[i]) % prime
    return found[size, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact polynomial of a symmetric matrix without negative eigenvalues,
    highest power first."""
    # Its coefficients are at most those of (x + trace / size) ** size.
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    primes = _primes(2 * (trace // size + 2) ** size)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(residues=[polynomial_modulo(matrix, int(p)) for p in batch["prime"]])

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
            .mapInPandas(residues, "prime long, residues array<long>").collect())
    found, product = [0] * (size + 1), 1
    for r in rows:
        inverse = pow(product, -1, r["prime"])
        found = [f + product * ((v - f) * inverse % r["prime"]) for f, v in zip(found, r["residues"])]
        product *= r["prime"]
    return [f - product if 2 * f > product else f for f in found]


def _roots_above(polynomial: list[int], bound: Fraction) -> int:
    """Roots greater than ``bound``: for a polynomial with real roots only, the
    sign changes after moving the bound to zero are exactly as many."""
    size = len(polynomial) - 1
    shifted = [c * bound.denominator ** i for i, c in enumerate(polynomial)]
    for end in range(size, 0, -1):
        for i in range(1, end + 1):
            shifted[i] += bound.numerator * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], at: Fraction) -> int:
    value, power = 0, 1
    for c in polynomial:
        value = value * at.numerator + c * power
        power *= at.denominator
    return (value > 0) - (value < 0)


def greatest_roots(polynomial: list[int], wanted: int) -> list[tuple[Fraction, int]]:
    """The greatest positive roots with their multiplicities, until ``wanted`` are
    counted. Roots that agree in all of DIGITS digits count as one."""
    while len(polynomial) > 1 and not polynomial[-1]:
        polynomial = polynomial[:-1]
    high = Fraction(1)
    while _roots_above(polynomial, high):
        high *= 2
    found, open_parts = [], [(Fraction(0), high, len(polynomial) - 1, 0)]
    while open_parts and sum(m for _, m in found) < wanted:
        # Roots in (low, high], of which there are ``below`` - ``above``.
        low, high, below, above = open_parts.pop()
        if below == above:
            continue
        narrow = low and (high - low) * 10 ** DIGITS < low
        if below - above == 1 and not narrow:
            sign = _sign(polynomial, high)
            while sign and (not low or (high - low) * 10 ** DIGITS >= low):
                middle = (low + high) / 2
                if _sign(polynomial, middle) in (0, sign):
                    high = middle
                else:
                    low = middle
            narrow = True
        if narrow:
            found.append((high, below - above))
            continue
        middle = (low + high) / 2
        count = _roots_above(polynomial, middle)
        open_parts += [(low, middle, below, count), (middle, high, count, above)]
    return found


def eigenvectors(matrix: list[list[int]], root: Fraction, count: int) -> list[list[float]]:
    """``count`` orthonormal vectors of the null space of ``matrix`` - ``root``, by
    inverse iteration in decimal arithmetic."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = 2 * DIGITS
        value = Decimal(root.numerator) / Decimal(root.denominator)
        a = np.array([[Decimal(v) for v in row] for row in matrix], object)
        a[np.arange(size), np.arange(size)] -= value
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            # A pivot of zero is as good as a very small one here.
            a[k, k] = a[k, k] or value.scaleb(-context.prec)
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
        found = []
        for n in range(count):
            start = random.Random(n)
            v = np.array([Decimal(start.random()) for _ in range(size)], object)
            for _ in range(3):
                v = v[order]
                for k in range(size):
                    v[k + 1:] -= a[k + 1:, k] * v[k]
                for k in range(size - 1, -1, -1):
                    v[k] /= a[k, k]
                    v[:k] -= a[:k, k] * v[k]
                v /= np.dot(v, v).sqrt()
                for other in found:
                    v = v - np.dot(v, other) * other
                v /= np.dot(v, v).sqrt()
            found.append(v)
        return [[float(c) for c in v] for v in found]


@dataclass
class Whitening:
    """Components by falling eigenvalue, with ``values`` and ``trace`` of the
    covariance."""

    scatter: Scatter
    components: np.ndarray
    values: list[float]
    trace: float


def fitted(distinct: DataFrame, size: int, wanted: int) -> Whitening:
    """Fit to the distinct vectors of ``units``; each component has a task."""
    spark, sums = distinct.sparkSession, scatter(distinct, size)
    matrix, squared = sums.matrix, sums.count ** 2
    trace = sum(matrix[i][i] for i in range(size))
    roots = greatest_roots(characteristic_polynomial(spark, matrix), wanted) if trace else []

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(p, v) for p in batch["place"] for v in eigenvectors(matrix, *roots[p])],
                               columns=["place", "vector"])

    found = []
    if roots:
        places = spark.range(0, len(roots), 1, len(roots)).withColumnRenamed("id", "place")
        found = places.mapInPandas(solve, "place long, vector array<double>").collect()
    found = sorted(found, key=lambda r: r["place"])[:wanted]
    return Whitening(sums, np.array([r["vector"] for r in found]).reshape(-1, size),
                     [float(roots[r["place"]][0] / squared) for r in found], float(Fraction(trace, squared or 1)))


def _whitened(x: np.ndarray, fit: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Deviations ``count * x - sums``, as integers, and whitened vectors."""
    count, sums = fit.scatter.count, fit.scatter.sums
    small = len(x) and (np.abs(x).max() + 1) * count < 2 ** 62 and max(map(abs, sums)) < 2 ** 62
    deviations = x * count - np.array(sums, np.int64) if small else x.astype(object) * count - np.array(sums, object)
    return deviations, (deviations / count).astype(float) @ fit.components.T / np.sqrt(fit.values)


def identity_error(distinct: DataFrame, fit: Whitening) -> float:
    """How far the covariance of all whitened distinct vectors is from the
    identity, in its worst entry."""
    size, wanted = fit.components.shape[1], len(fit.values)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((wanted + 1, wanted + 1))
        for batch in batches:
            white = _whitened(_matrix(batch.column(0), size), fit)[1]
            white = np.column_stack([np.ones(len(white)), white])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["place", "total"])

    rows = (distinct.select("units").mapInArrow(partial, "place long, total double").groupBy("place")
            .agg(F.sum("total").alias("total")).collect())
    means = np.array([r["total"] for r in sorted(rows, key=lambda r: r["place"])]).reshape(wanted + 1, -1) / fit.scatter.count
    return float(np.abs(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(wanted)).max())


def whitened(rows: DataFrame, key: str, vector: str, components: int = 16) -> DataFrame:
    """One row per vector and component: ``key``, ``component`` from 1, ``n`` (the
    distinct vectors), ``deviation`` (squared distance from the mean times n
    squared, null beyond a long), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error``."""
    units = whole_vectors(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector")
    distinct = stage(units.select("units").distinct(), "vectors")
    common = (distinct.groupBy(F.size("units").alias("size")).count().filter("size > 0")
              .orderBy(F.desc("count"), F.desc("size")).first())
    size = common["size"] if common else 1
    distinct = distinct.filter(F.size("units") == size)
    kind = rows.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    fit = fitted(distinct, size, components)
    if not fit.values:
        return rows.sparkSession.createDataFrame([], schema)
    error, found = identity_error(distinct, fit), len(fit.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations, white = _whitened(_matrix(batch.column(1), size), fit)
            far = [int(d) if d < 2 ** 63 else None for d in _squares(deviations)]
            each = pa.array(np.repeat(np.arange(len(batch)), found))
            every = len(batch) * found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(every, fit.scatter.count)), pa.array(far, pa.int64()).take(each), pa.array(white.ravel()),
                 pa.array(np.tile(np.array(fit.values) / fit.trace, len(batch))), pa.array(np.full(every, error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return units.filter(F.size("units") == size).select("key", "units").mapInArrow(project, schema)


def _squares(deviations: np.ndarray) -> np.ndarray:
    if deviations.dtype != object and isqrt(2 ** 63 // deviations.shape[1]) <= np.abs(deviations).max(initial=0):
        deviations = deviations.astype(object)
    return (deviations * deviations).sum(axis=1)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along the sixteen components of greatest variance."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
