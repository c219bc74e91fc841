"""Text scores by a hierarchical Pitman-Yor language model.

Every word is a context, and every context a restaurant: the tokens that follow
the word are its customers, and their words its dishes. A new table draws its dish
from the parent restaurant, which all contexts share, so a context that has seen
little falls back on the whole corpus.

The seating is sampled by Gibbs sweeps. All customers of a dish leave their
restaurant and take their seats anew, given the tables of the other dishes as they
were left by the sweep before. Predictive probabilities are averaged over several
seatings; those of a context sum to one over all words and one unknown word.

The words are dealt out over the cluster, and a task seats the customers of its
own dishes in all restaurants. After each sweep, the tasks exchange the numbers of
tables of the contexts that they share: every context belongs to one task, which
adds up what it is sent and answers with the sums.

Texts are turned into numbers. A chunk of documents asks the task that owns a word
for each distinct pair of context and word once, with the number of times it was
seen in training, and gets the pair's probability back. What is read several times
lies in files on shared storage, written once, and only its address is shuffled.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from . import files
from .arrow import as_bytes, hashed_fold
from .staging import stage

DISCOUNT, STRENGTH = 0.8, 1.0
_END = b"\n"  # no word holds a line feed
_CHUNK_TOKENS = 1 << 20
_BUCKET_BYTES = 1 << 24
# Hashes of contexts; a text's first token follows context 0.
_CONTEXT_BITS = np.uint64((1 << 48) - 1)


def pack(**arrays: np.ndarray) -> bytes:
    """Compressed arrays; the bytes of numbers are stored by significance."""
    out = io.BytesIO()
    np.savez(out, **{k: np.ascontiguousarray(v).view(np.uint8).reshape(len(v), -1).T if len(v) else v for k, v in arrays.items()},
             **{f"{k}_": np.zeros(0, v.dtype) for k, v in arrays.items()})
    return zstandard.ZstdCompressor(level=1).compress(out.getvalue())


def unpack(body: bytes) -> dict[str, np.ndarray]:
    found = np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(body)))
    return {k: np.ascontiguousarray(found[k].T).reshape(-1).view(found[f"{k}_"].dtype) if found[k].size else found[f"{k}_"]
            for k in found.files if not k.endswith("_")}


def seat(customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Numbers of tables after seating the customers of each dish.

    ``weight`` is the dish's weight for a new table. Customers choose one by one;
    where more than sixteen are seated, as many as a sixteenth of them come at once,
    among whom the chances hardly change.
    """
    tables = np.minimum(customers, 1)
    waiting, seated = np.flatnonzero(customers > 1), 1
    while len(waiting):
        w, t = weight[waiting], tables[waiting]
        coming = np.minimum(customers[waiting] - seated, max(1, seated // 16))
        tables[waiting] += rng.binomial(coming, w / (w + seated - DISCOUNT * t))
        seated += int(coming.max())
        waiting = waiting[customers[waiting] > seated]
    return tables


@dataclass(frozen=True)
class Parent:
    """Sizes of the parent restaurant, and the numbers of distinct words and of
    training tokens."""

    customers: int
    tables: int
    words: int
    tokens: int

    @property
    def new_dish(self) -> float:
        """Weight with which the parent opens a table for one given word."""
        return (STRENGTH + DISCOUNT * self.tables) / (self.words + 1)

    def chance(self, customers: np.ndarray | int, tables: np.ndarray | int) -> np.ndarray | float:
        return (customers - DISCOUNT * tables + self.new_dish) / (STRENGTH + self.customers)


@dataclass
class Dishes:
    """The words that one task owns, by hash, in all restaurants.

    ``pairs`` are the places of a word and of one of ``contexts`` in one number,
    with training ``counts`` and ``tables``; ``above`` are each word's tables in the
    parent. ``contexts`` has all that texts ask for, seen in training or not, with
    ``size`` and ``occupied``, their customers and tables in the whole cluster.
    """

    words: np.ndarray
    contexts: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray
    tables: np.ndarray
    above: np.ndarray

    @classmethod
    def merged(cls, parts: list[dict[str, np.ndarray]]) -> Dishes:
        hashes, contexts, counts = (np.concatenate([p[k] for p in parts]) for k in ("hashes", "contexts", "counts"))
        every, at = np.unique(contexts, return_inverse=True)
        seen = counts > 0
        words, place = np.unique(hashes[seen], return_inverse=True)
        pairs, own = np.unique(place * len(every) + at[seen], return_inverse=True)
        counts = np.bincount(own, counts[seen], len(pairs)).astype(np.int64)
        return cls(words, every, pairs, counts, np.minimum(counts, 1), np.ones(len(words), np.int64))

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(self.pairs, max(1, len(self.contexts)))

    def sums(self) -> dict[str, np.ndarray]:
        """Customers and tables of each context, as far as this task has them."""
        at = self.split()[1]
        return {"contexts": self.contexts, **{name: np.bincount(at, values, len(self.contexts)).astype(np.int64)
                                              for name, values in (("size", self.counts), ("occupied", self.tables))}}

    def base(self, parent: Parent) -> np.ndarray:
        """The parent's probability of each word."""
        return parent.chance(np.bincount(self.split()[0], self.tables, len(self.words)), self.above)

    def sweep(self, occupied: np.ndarray, parent: Parent, rng: np.random.Generator) -> None:
        word, at = self.split()
        weight = (STRENGTH + DISCOUNT * (occupied[at] - self.tables)) * self.base(parent)[word]
        self.tables = seat(self.counts, weight, rng)
        customers = np.bincount(word, self.tables, len(self.words)).astype(np.int64)
        self.above = seat(customers, np.full(len(customers), parent.new_dish), rng)


@dataclass
class Seating:
    """What a sampled seating says about the pairs that one task owns."""

    dishes: Dishes
    size: np.ndarray
    occupied: np.ndarray
    parent: Parent

    @cached_property
    def below(self) -> np.ndarray:
        """The parent's probability of each word, then that of an unknown one."""
        return np.append(self.dishes.base(self.parent), self.parent.chance(0, 0))

    @cached_property
    def own(self) -> np.ndarray:
        """What each pair has by itself, then 0 for pairs that weren't seen."""
        return np.append(self.dishes.counts - DISCOUNT * self.dishes.tables, 0.0)

    def chances(self, places: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """The probability of each pair, given the places of :func:`located`."""
        word, at, pair = places
        return (self.own[pair] + (STRENGTH + DISCOUNT * self.occupied[at]) * self.below[word]) / (STRENGTH + self.size[at])


def located(dishes: Dishes, hashes: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of words, contexts and pairs; one past the end for words and pairs
    without training counts."""
    place, known = _find(dishes.words, hashes)
    at, _ = _find(dishes.contexts, contexts)
    pair, seen = _find(dishes.pairs, place * len(dishes.contexts) + at)
    return np.where(known, place, len(dishes.words)), at, np.where(seen & known, pair, len(dishes.pairs))


def _shortened(chances: np.ndarray) -> np.ndarray:
    """Floats without their last eight bits, so that they take three bytes when
    packed; a logarithm changes by less than 0.00001."""
    return (chances.astype(np.float32).view(np.uint32) & np.uint32(0xFFFFFF00)).view(np.float32)


def _find(among: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a sorted array, and whether the values are there."""
    at = np.searchsorted(among, wanted)
    inside = np.minimum(at, max(0, len(among) - 1))
    return inside, (among[inside] == wanted) if len(among) else np.zeros(len(wanted), bool)


class _Chunk:
    """Documents that are turned into numbers together."""

    def __init__(self):
        self.places: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.tokens: list[np.ndarray] = []
        self.docs: list[tuple[int | None, bool]] = []
        self.size = 0

    def add(self, doc: int | None, held_out: bool, text: bytes | None) -> None:
        words = [*(text or b"").lower().split(), _END]
        self.tokens.append(np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)))
        self.docs.append((doc, held_out))
        self.size += len(words)

    def rows(self, chunk: int, buckets: int, heap: files.Heap) -> Iterator[dict]:
        """The documents as codes of pairs, then the pairs of each bucket in the
        order of their codes."""
        words = list(self.places)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)
        lengths = np.array([len(t) for t in self.tokens])
        tokens = np.concatenate(self.tokens)
        # Places of the words before, from 1; 0 at the start of a text.
        context = np.concatenate([[0], tokens[:-1] + 1])
        context[np.cumsum(lengths)[:-1]] = 0
        rank = np.empty(len(words), np.int64)
        order = np.lexsort((hashes, hashes % np.uint64(buckets)))
        rank[order] = np.arange(len(words))
        pairs, codes = np.unique(rank[tokens] * (len(words) + 1) + context, return_inverse=True)
        trained = np.repeat(np.array([not held for _, held in self.docs]), lengths)
        counts = np.bincount(codes[trained], minlength=len(pairs))
        own = hashes[order][pairs // (len(words) + 1)]
        before = np.append(np.uint64(0), hashes & _CONTEXT_BITS)[pairs % (len(words) + 1)]
        bucket = (own % np.uint64(buckets)).astype(np.int64)
        yield {"chunk": chunk, "bucket": -1, "docs": [d for d, _ in self.docs], "held_out": [h for _, h in self.docs],
               "parts": [heap.put(pack(codes=codes.astype(np.uint32), lengths=lengths))]}
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(pairs)]
        for a, b in zip(cuts, cuts[1:]):
            yield {"chunk": chunk, "bucket": int(bucket[a]), "docs": None, "held_out": None, "parts": [heap.put(pack(
                hashes=own[a:b], contexts=before[a:b], counts=counts[a:b]))]}


_PARTS = pa.list_(pa.struct([("file", pa.string()), ("at", pa.int64()), ("length", pa.int64())]))
_ROWS = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("docs", pa.list_(pa.int64())),
                   ("held_out", pa.list_(pa.bool_())), ("parts", _PARTS), ("body", pa.binary())])


def stored(row: dict) -> dict[str, np.ndarray]:
    """The arrays at the addresses of a row."""
    return {name: values for part in row["parts"] for name, values in unpack(files.fetch(part)).items()}


def _numbered(docs: DataFrame, buckets: int, folder: str) -> DataFrame:
    """``docs`` (id, held_out, text) as the rows of chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, number = _Chunk(), TaskContext.get().partitionId() << 32
        with files.Heap(folder) as heap:
            for batch in batches:
                for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2))):
                    chunk.add(*row)
                    if chunk.size >= _CHUNK_TOKENS:
                        yield pa.RecordBatch.from_pylist(list(chunk.rows(number, buckets, heap)), _ROWS)
                        chunk, number = _Chunk(), number + 1
            if chunk.size:
                yield pa.RecordBatch.from_pylist(list(chunk.rows(number, buckets, heap)), _ROWS)

    return docs.mapInArrow(run, f"chunk long, bucket long, docs array<long>, held_out array<boolean>, {files.PARTS}, body binary")


def _by(column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Consecutive rows with equal values of ``column``."""
    key, held = None, []
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            if held and row[column] != key:
                yield key, held
                held = []
            key = row[column]
            held.append(row)
    if held:
        yield key, held


_SENT = f"bucket long, owner long, {files.PARTS}, words long, tokens long, tables long, above long"


def _sent(bucket: int, owner: int, parts: list[dict], words: int = 0, tokens: int = 0, tables: int = 0,
          above: int = 0) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([owner]), pa.array([parts], _PARTS),
                                       *[pa.array([v]) for v in (words, tokens, tables, above)]],
                                      names=["bucket", "owner", "parts", "words", "tokens", "tables", "above"])


def _owners(contexts: np.ndarray, buckets: int) -> np.ndarray:
    """The task that adds up each context, in the order of the contexts."""
    return ((contexts >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _seats(bucket: int, dishes: Dishes, buckets: int, heap: files.Heap, fixed: dict[int, dict]) -> Iterator[pa.RecordBatch]:
    """A bucket's seating, and what the owners of its contexts need to know of it.

    ``fixed`` has the addresses of what no sweep changes: the counts, as owner -1,
    and the contexts of each owner."""
    if not fixed:
        fixed[-1] = heap.put(pack(words=dishes.words, pairs=dishes.pairs, counts=dishes.counts))
    yield _sent(bucket, -1, [fixed[-1], heap.put(pack(tables=dishes.tables, above=dishes.above))], len(dishes.words),
                int(dishes.counts.sum()), int(dishes.tables.sum()), int(dishes.above.sum()))
    sums, owner = dishes.sums(), _owners(dishes.contexts, buckets)
    for one in np.unique(owner).tolist():
        part = slice(*np.searchsorted(owner, [one, one + 1]))
        if one not in fixed:
            fixed[one] = heap.put(pack(contexts=dishes.contexts[part]))
        yield _sent(bucket, one, [fixed[one], heap.put(pack(**{k: sums[k][part] for k in ("size", "occupied")}))])


def _seated(asked: DataFrame, buckets: int, folder: str) -> DataFrame:
    """The dishes of each bucket, every one at its first table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with files.Heap(folder) as heap:
            for bucket, rows in _by("bucket", batches):
                yield from _seats(bucket, Dishes.merged([*map(stored, rows)]), buckets, heap, {})

    return asked.select("bucket", "parts").repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(run, _SENT)


def _exchanged(state: DataFrame, buckets: int, folder: str) -> DataFrame:
    """The seatings, with the customers and tables that the contexts of each owner
    have in the whole cluster."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with files.Heap(folder) as heap:
            for owner, rows in _by("owner", batches):
                parts = [*map(stored, rows)]
                every, at = np.unique(np.concatenate([p["contexts"] for p in parts]), return_inverse=True)
                sums = {k: np.bincount(at, np.concatenate([p[k] for p in parts]), len(every)).astype(np.int64)
                        for k in ("size", "occupied")}
                for row, places in zip(rows, np.split(at, np.cumsum([len(p["contexts"]) for p in parts])[:-1])):
                    yield _sent(row["bucket"], owner, [row["parts"][0], heap.put(pack(**{k: v[places] for k, v in sums.items()}))])

    answers = (state.filter("owner >= 0").repartition(buckets, "owner").sortWithinPartitions("owner", "bucket")
               .mapInArrow(answer, _SENT))
    return state.filter("owner < 0").unionByName(answers).select("bucket", "owner", "parts")


def _seating(rows: list[dict], parent: Parent) -> Seating:
    """The seating of a bucket from its own row and the answers of all owners, in order."""
    answers = [*map(stored, rows[1:])]
    contexts, size, occupied = (np.concatenate([a[k] for a in answers]) for k in ("contexts", "size", "occupied"))
    return Seating(Dishes(contexts=contexts, **stored(rows[0])), size, occupied, parent)


def scored(docs: DataFrame, held_out: str, *, key: str = "doc_id", text: str = "text", sweeps: int = 0, samples: int = 2,
           seed: int = 11) -> DataFrame:
    """Score every text by a model of those for which ``held_out`` is false.

    Returns the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies alone)
    and ``score``; both scores are base-10 logarithms of the whole text's
    probability. Words are split at ASCII white space, A-Z in lower case, and
    every text ends with an end token, so an empty or null text has one token.
    Repeated rows count each time and get equal scores. ``sweeps`` seatings are
    passed over before ``samples`` of them are averaged; a sweep seats everybody
    anew, so the first one is a sample already.
    """
    texts = docs.select(F.col(key).cast("long"), F.col(held_out), text)
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = 1 + size // _BUCKET_BYTES
    folder = f"{run_dir(docs.sparkSession, 'llm')}/language_model"
    rows = stage(_numbered(texts, buckets, folder), "chunks")
    asked = rows.filter("bucket >= 0").select("chunk", "bucket", "parts")
    state, seatings = stage(_seated(asked, buckets, folder), "seating"), []

    def sizes(state: DataFrame) -> Parent:
        total = state.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tables", "above", "words", "tokens")]).first()
        return Parent(*total)

    parent = sizes(state)
    for sweep in range(sweeps + samples):
        def reseat(batches: Iterator[pa.RecordBatch], parent=parent, sweep=sweep) -> Iterator[pa.RecordBatch]:
            with files.Heap(folder) as heap:
                for bucket, parts in _by("bucket", batches):
                    now = _seating(parts, parent)
                    now.dishes.sweep(now.occupied, parent, np.random.default_rng([seed, sweep, bucket]))
                    yield from _seats(bucket, now.dishes, buckets, heap, {r["owner"]: r["parts"][0] for r in parts})

        known = stage(_exchanged(state, buckets, folder), "sums")
        if sweep > sweeps:
            seatings.append((known, parent))
        state = stage(known.repartition(buckets, "bucket").sortWithinPartitions("bucket", "owner").mapInArrow(reseat, _SENT),
                      "seating")
        parent = sizes(state)
    seatings.append((_exchanged(state, buckets, folder), parent))
    parents = [parent for _, parent in seatings]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each bucket's seatings come first, then what the chunks ask, one by one.
        bucket, held, found = None, [], []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["bucket"] != bucket:
                bucket, held, found = row["bucket"], [[] for _ in parents], []
            if row["sample"] < len(parents):
                held[row["sample"]].append(row)
                continue
            if held:
                found, held = [_seating(parts, p) for parts, p in zip(held, parents)], []
                word, _ = found[0].dishes.split()
                seen = np.bincount(word, found[0].dishes.counts, len(found[0].dishes.words) + 1).astype(np.int64)
            part = stored(row)
            # All seatings have the same words, contexts and pairs.
            places = located(found[0].dishes, part["hashes"], part["contexts"])
            chance = sum(f.chances(places) for f in found) / len(found)
            yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], "bucket": bucket, "body": pack(
                chances=_shortened(chance), known=seen[places[0]])}], _ROWS)

    questions = asked.select("bucket", F.lit(len(seatings)).alias("sample"), F.lit(0).cast("long").alias("owner"), "chunk", "parts")
    for i, (known, _) in enumerate(seatings):
        questions = questions.unionByName(known.select("bucket", F.lit(i).alias("sample"), "owner",
                                                       F.lit(None).cast("long").alias("chunk"), "parts"))
    answers = questions.repartition(buckets, "bucket").sortWithinPartitions("bucket", "sample", "owner").mapInArrow(answer, rows.schema)
    tokens, words = parent.tokens, parent.words

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (head, *parts) in _by("chunk", batches):
            found = [unpack(p["body"]) for p in parts]
            logs = np.log10(np.concatenate([f["chances"] for f in found]).astype(float))
            known = np.concatenate([f["known"] for f in found])
            plain = np.log10((known + 0.5) / (tokens + 0.5 * (words + 1)))
            body = stored(head)
            starts = np.concatenate([[0], np.cumsum(body["lengths"])[:-1]])
            sums = [np.add.reduceat(values[body["codes"]], starts) for values in ((known > 0).astype(np.int64), plain, logs)]
            yield pa.RecordBatch.from_arrays([
                pa.array(head["docs"], pa.int64()), pa.array(head["held_out"], pa.bool_()),
                pa.array(body["lengths"], pa.int64()), pa.array(sums[0], pa.int64()),
                pa.array(np.full(len(starts), tokens), pa.int64()), pa.array(sums[1]), pa.array(sums[2])],
                names=[key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (rows.filter("bucket < 0").unionByName(answers).repartition(buckets, "chunk").sortWithinPartitions("chunk", "bucket")
            .mapInArrow(score, f"`{key}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                               "base_score double, score double"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them, with the
    perplexity per token."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (hashed_fold("doc_id", 5) == 1).alias("held_out"), "text")
    return scored(docs, "held_out").withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
