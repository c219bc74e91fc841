"""Benchmark items that leaked into documents, found by latent semantic search.

The items form a TF-IDF matrix, with document frequencies counted over the
whole corpus. A randomised singular value decomposition, whose products run as
Spark jobs over the items, gives each term coordinates in a latent space.
Overlapping windows of every document are compared with all items there by
cosine. A window that shares a run of four words with an item is a candidate as
well, since a copy among other text can be far from the item as a whole. For each
candidate, the longest common subsequence of words decides:
a copy keeps most of the item's words in order; a paraphrase keeps fewer, but
gives the item's answer away word for word. Items too short for that are looked
up as whole runs of words.

In scripts that put no blanks between words, such as Chinese, Japanese or Thai,
every character counts as a word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import as_bytes, with_columns

WINDOW, STEP = 32, 8
RUN = 4
# Items that one search takes, as each task holds the index of all of them.
MOST_ITEMS = 100_000
_WINDOWS = 4096
# UTF-8 characters of scripts without blanks between words: Thai and Lao,
# Burmese, Khmer, kana and Chinese characters with their punctuation.
_UNSPACED = re.compile(rb"\xE0[\xB8-\xBB].|\xE1(?:[\x80-\x81].|\x82[\x80-\x9F]|[\x9E-\x9F].)|\xE3[\x80-\x83\x90-\xBF]."
                       rb"|[\xE4-\xE9]..|\xEF(?:[\xA4-\xAB]|[\xBC-\xBE]).|\xF0[\xA0-\xB3]..", re.DOTALL)
_LEADS = re.compile(rb"[\xE0\xE1\xE3-\xE9\xEF\xF0]")
_MARKS = b"\"'`.,;:!?()[]{}*_"


def split(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, with A-Z in lower case."""
    text = text or b""
    if not text.isascii() and _LEADS.search(text):
        text = _UNSPACED.sub(rb" \g<0> ", text.replace("\u3000".encode(), b" "))
    return text.lower().split()


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, with the places of ``a`` as
    the bits of one number."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = free = (1 << len(a)) - 1
    for word in b:
        match = free & places.get(word, 0)
        free = ((free + match) | (free - match)) & full
    return len(a) - free.bit_count()


def holds(words: list, part: list) -> bool:
    """Whether ``part`` stands in ``words`` as one run."""
    return any(words[i:i + len(part)] == part for i, word in enumerate(words) if word == part[0]) if part else False


def _runs(terms: np.ndarray) -> np.ndarray:
    """A hash of each run of RUN terms, and 0 where one of them is unknown."""
    count = len(terms) - RUN + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    codes, known = np.zeros(count, np.uint64), np.ones(count, bool)
    for i in range(RUN):
        part = terms[i:i + count]
        codes = (codes ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(29)
        known &= part >= 0
    return np.where(known, codes | np.uint64(1), np.uint64(0))


@dataclass
class Items:
    """Search index of one block of benchmark items."""

    ids: list
    words: list[list[bytes]]
    answers: list[list[bytes]]
    terms: dict[bytes, int]
    axes: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    placed: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def __post_init__(self):
        n = len(self.words)
        self.lengths = np.array([len(w) for w in self.words])
        # How often each term stands in each item, then whether in its answer.
        self.held = np.zeros((len(self.terms), 2 * n), np.float32)
        for i, (own, answer) in enumerate(zip(self.words, self.answers)):
            for word in own:
                self.held[self.terms[word], i] += 1
            self.held[[self.terms[w] for w in {*answer} & self.terms.keys()], n + i] = 1
        self.answer_terms = self.held[:, n:].sum(axis=0)
        runs = [_runs(np.array([self.terms[w] for w in own])) for own in self.words]
        codes, owners = np.concatenate([*runs, np.zeros(0, np.uint64)]), np.repeat(np.arange(n), [*map(len, runs)])
        order = np.argsort(codes, kind="stable")
        self.runs, self.run_items = codes[order], owners[order]

    def possible(self, known: np.ndarray, copy: float, paraphrase: float) -> np.ndarray:
        """Items of which a text with the terms ``known`` has enough words for a
        copy, or for a paraphrase with the answer. No other item can leak."""
        there = self.held[np.unique(known[known >= 0])].sum(axis=0)
        own, answer = np.split(there, 2)
        return np.flatnonzero(own >= np.where(answer >= self.answer_terms, min(copy, paraphrase), copy) * self.lengths)

    def candidates(self, words: list[bytes], cosine: float, copy: float,
                   paraphrase: float) -> dict[int, list[tuple[int, float]]]:
        """For each item that can leak, the starts of windows that reach ``cosine``."""
        found: dict[int, list[tuple[int, float]]] = {}
        known = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        items = self.possible(known, copy, paraphrase)
        starts = np.arange(0, max(1, len(words) - WINDOW + STEP), STEP)
        if not len(items):
            return found
        shared = _runs(known)
        low_, high_ = (np.searchsorted(self.runs, shared, side) for side in ("left", "right"))
        hits = [(min(at // STEP, len(starts) - 1), item) for at in np.flatnonzero(high_ > low_)
                for item in self.run_items[low_[at]:high_[at]]]
        place = np.full(len(self.words), -1)
        place[items] = np.arange(len(items))
        hits = sorted({(int(w), int(place[i])) for w, i in hits if place[i] >= 0})
        for at in range(0, len(starts), _WINDOWS):
            some = starts[at:at + _WINDOWS]
            # Windows overlap, so their sums are put together from those of steps.
            low = int(some[0])
            part = known[low:int(some[-1]) + WINDOW]
            steps = np.zeros((int(some[-1] - low + WINDOW) // STEP, self.axes.shape[1]))
            inside = np.flatnonzero(part >= 0)
            if len(inside):
                step, first = np.unique(inside // STEP, return_index=True)
                steps[step] = np.add.reduceat(self.axes[part[inside]], first)
            latent = sum(steps[(some - low) // STEP + i] for i in range(WINDOW // STEP))
            cosines = latent @ self.placed[items].T / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
            near = cosines >= cosine
            for window, item in hits[bisect_left(hits, (at,)):bisect_left(hits, (at + len(some),))]:
                near[window - at, item] = True
            for window, item in zip(*np.nonzero(near)):
                found.setdefault(int(items[item]), []).append((int(some[window]), float(cosines[window, item])))
        return found

    def leaks(self, words: list[bytes], cosine: float, copy: float, paraphrase: float) -> list[dict]:
        """Items that the text gives away, each with its best window."""
        leaks = []
        for item, windows in (self.candidates(words, cosine, copy, paraphrase) if words else {}).items():
            own, best, seen = self.words[item], None, set()
            for start, near in sorted(windows, key=lambda w: -w[1]):
                # A passage reaches as far around its window as the item is
                # long, so it covers the windows close by as well.
                reach = len(own) // 2 // STEP * STEP
                if not seen.isdisjoint(range(start - reach, start + reach + 1, STEP)):
                    continue
                seen.add(start)
                passage = words[max(0, start - len(own)):start + WINDOW + len(own)]
                answered = holds(passage, self.answers[item])
                least = min(copy, paraphrase) if answered else copy
                if sum(map({*passage}.__contains__, own)) < least * len(own):
                    continue
                share = common_words(own, passage) / len(own)
                if (share >= copy or share >= paraphrase and answered) and (best is None or share > best["common"]):
                    best = {"item": self.ids[item], "cosine": float(np.clip(near, 0, 1)), "common": share, "answered": answered}
            if best:
                leaks.append(best)
        return leaks


def _bare(words: list[bytes]) -> list[bytes]:
    """``words`` without the marks around them, such as quotes and full stops."""
    return [*filter(None, (w.strip(_MARKS) for w in words))]


class ShortItems:
    """Items that count only where all their words stand as one run."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.runs: dict[bytes, list[tuple[int, list[bytes]]]] = {}
        for item, words in items:
            if own := _bare(words):
                self.runs.setdefault(own[0], []).append((item, own))

    def leaks(self, words: list[bytes], *_: float) -> list[dict]:
        words = _bare(words)
        found = {item for at, word in enumerate(words) for item, own in self.runs.get(word, ())
                 if words[at:at + len(own)] == own}
        return [{"item": item, "cosine": 1.0, "common": 1.0, "answered": True} for item in sorted(found)]


def _document_frequencies(docs: DataFrame, text: str, terms: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for value in as_bytes(batch.column(0)):
                present = shared.value.keys() & {*split(value)}
                seen[[shared.value[w] for w in present]] += 1
                seen[-1] += 1
        hit = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(seen[hit])], names=["term", "n"])

    rows = docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    found = np.zeros(len(terms) + 1, np.int64)
    for term, n in rows:
        found[term] = n
    return found[:-1], int(found[-1])


def latent_axes(passages: DataFrame, terms: int, rank: int, *, passes: int = 3, extra: int = 10,
                seed: int = 7) -> np.ndarray:
    """Right singular vectors (``terms`` by ``rank``) of a sparse matrix.

    ``passages`` has one row per passage: ``terms array<long>`` and ``weights
    array<double>``. Each pass multiplies a random block of vectors by the
    matrix and its transpose, the rows of which stay on their executors.
    """
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((terms, min(terms, rank + extra))))[0]
    spread: np.ndarray | None = None
    for _ in range(passes):
        shared = passages.sparkSession.sparkContext.broadcast(basis)

        def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shared.value.shape)
            for batch in batches:
                for ids, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    total[ids] += np.outer(weights, np.array(weights) @ shared.value[ids])
            hit = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array([r.tobytes() for r in total[hit]], pa.binary())],
                                             names=["term", "row"])

        spread = np.zeros(basis.shape)
        for term, row in passages.mapInArrow(product, "term long, row binary").collect():
            spread[term] += np.frombuffer(row)
        basis, turn = np.linalg.qr(spread)
    order = np.linalg.svd(turn)[0] if passes else np.eye(basis.shape[1])
    return (basis @ order)[:, :rank]


def index(benchmark: DataFrame, docs: DataFrame, *, item: str = "item_id", text: str = "text",
          docs_text: str = "text", answer: str | None = None, rank: int = 128, least_words: int = 8, answer_words: int = 5,
          block: int = 1000) -> list[Items | ShortItems]:
    """Search indexes of the benchmark, one for each ``block`` items.

    Items of fewer than ``least_words`` words count only where they stand as a
    whole, because chance finds parts of them everywhere. Without a column
    ``answer``, the last ``answer_words`` words of an item count as its answer, or
    twice as many characters in scripts without blanks. A benchmark of more than
    MOST_ITEMS items has to be searched in parts.
    """
    spark, indexes = docs.sparkSession, []
    columns = [item, text, *([answer] if answer else [])]
    short: list[tuple[int, list[bytes]]] = []
    rows, blocks = benchmark.select(*columns).filter(F.col(text).isNotNull()).distinct().toLocalIterator(), [[]]
    for row in rows:
        if len(short) + block * (len(blocks) - 1) >= MOST_ITEMS:
            raise ValueError(f"more than {MOST_ITEMS} items; search for them in parts")
        own = split(row[1].encode())
        if len(own) < least_words:
            short.append((row[0], own))
        else:
            if len(blocks[-1]) == block:
                blocks.append([])
            last = answer_words * (2 if _UNSPACED.match(own[-1]) else 1)
            blocks[-1].append((row[0], own, split((row[2] or "").encode()) if answer else own[-last:]))
    every = {w: i for i, w in enumerate(sorted({w for rows in blocks for r in rows for w in r[1]}))}
    frequencies, n = _document_frequencies(docs, docs_text, every) if every else (np.zeros(0), 0)
    for rows in filter(None, blocks):
        rows.sort(key=lambda r: (str(r[0]), r[1]))
        terms = {w: i for i, w in enumerate(sorted({w for r in rows for w in r[1]}))}
        found = Items([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], terms)
        idf = np.log((n + 2) / (frequencies[[every[w] for w in terms]] + 1))
        coded = [[terms[w] for w in r[1]] for r in rows]
        matrix = [(ids.tolist(), (counts * idf[ids]).tolist())
                  for ids, counts in (np.unique(c, return_counts=True) for c in coded)]
        passages = spark.createDataFrame(matrix, "terms array<long>, weights array<double>").coalesce(4)
        axes = latent_axes(passages, len(terms), min(rank, len(rows)))
        placed = np.stack([np.array(w) @ axes[i] for i, w in matrix])
        found.placed = placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)
        found.axes = axes * idf[:, None]
        indexes.append(found)
    return [*indexes, ShortItems(short)] if short else indexes


def with_leaks(docs: DataFrame, indexes: list[Items | ShortItems], *, text: str = "text", cosine: float = 0.45, copy: float = 0.8,
               paraphrase: float = 0.5, drop_text: bool = False) -> DataFrame:
    """``docs`` with ``leaks``: the items that each whole text gives away, with
    the cosine, the share of the item's words found in order, and whether its
    answer stands there. Null and empty texts give nothing away."""
    shared = docs.sparkSession.sparkContext.broadcast(indexes)
    kind = pa.list_(pa.struct([("item", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64()),
                               ("answered", pa.bool_())]))

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array([[leak for part in shared.value for leak in part.leaks(words, cosine, copy, paraphrase)]
                          for words in map(split, as_bytes(column))], kind)]

    return with_columns(docs, text, "leaks array<struct<item: bigint, cosine: double, common: double, answered: boolean>>",
                        compute, drop_source=drop_text)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it gives away."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, index(spark.read.parquet(f"{folder}/benchmark.parquet"), docs), drop_text=True)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.cosine", "leak.common", "leak.answered")


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that give no benchmark item away, with their own columns."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return with_leaks(packed, index(benchmark, docs), drop_text=True).filter(F.size("leaks") == 0).select("row.*")
