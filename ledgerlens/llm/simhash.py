"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint holds, bit by bit, the majority of the hashes of its
word shingles. Documents whose fingerprints differ in few bits are linked, and
linked documents form a group.

Fingerprints within ``radius`` bits of each other agree in at least one of
``radius + 1`` bit bands. Distinct fingerprints are therefore dealt out by the
value of each band, and each such shard gets its own BK-tree: the children of
a node are keyed by their distance to it, so a search follows only the edges
within the radius. The trees stay where their shard is, because a broadcast of
all trees would grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import as_bytes, with_columns
from .components import connected_components
from .staging import stage

SEED = 42
_BLOCK = 1 << 16
_FRONTIER = 1 << 20


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text, with A-Z in lower case; 0 if it has no word.

    Words are split at ASCII white space. A text of fewer than ``shingle``
    words has one shingle: all of them.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    starts, ends = starts[:len(words) - last], ends[last:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at:at + _BLOCK].tolist(), ends[at:at + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


class BKForest:
    """One BK-tree for each shard of ``codes``; ``shards`` is sorted.

    All trees grow level by level at once: of the codes that wait at a node,
    the first at each distance becomes its child, and the rest go on to that
    child.
    """

    def __init__(self, codes: np.ndarray, shards: np.ndarray):
        self.codes = codes
        first = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]])) if len(codes) else np.zeros(0, int)
        self.root = np.repeat(first, np.diff(np.append(first, len(codes))))
        edges, children = [], []
        waiting = np.setdiff1d(np.arange(len(codes)), first, assume_unique=True)
        at = self.root[waiting]
        while len(waiting):
            edge = at * 65 + np.bitwise_count(codes[waiting] ^ codes[at])
            order = np.argsort(edge, kind="stable")
            waiting, edge = waiting[order], edge[order]
            new = np.concatenate([[True], edge[1:] != edge[:-1]])
            edges.append(edge[new])
            children.append(waiting[new])
            at = waiting[new][np.cumsum(new) - 1][~new]
            waiting = waiting[~new]
        keys = np.concatenate([*edges, np.zeros(0, int)])
        order = np.argsort(keys, kind="stable")
        self.edges = keys[order]
        self.children = np.concatenate([*children, np.zeros(0, int)])[order].astype(int)

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in one shard within ``radius`` bits, each once."""
        todo = [(np.arange(len(self.codes)), self.root)] if len(self.codes) else []
        while todo:
            query, node = todo.pop()
            if len(query) > _FRONTIER:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype(int)
            near = (distance <= radius) & (query < node)
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            width = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), side="right") - low
            total = int(width.sum())
            if total:
                step = np.arange(total) - np.repeat(np.cumsum(width) - width, width)
                todo.append((np.repeat(query, width), self.children[np.repeat(low, width) + step]))


def _spanning_links(codes: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked code with the first code of its group in the shard."""
    group = np.arange(len(codes))
    for a, b in BKForest(codes, shards).links(radius):
        while len(a):
            x, y = group[a], group[b]
            open_ = x != y
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
            while (group != group[group]).any():
                group = group[group]
    linked = np.flatnonzero(group != np.arange(len(codes)))
    return codes[linked], codes[group[linked]]


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and shards of consecutive batches, cut only between shards."""
    codes, shards = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        codes = np.concatenate([codes, batch.column(0).to_numpy().view(np.uint64)])
        shards = np.concatenate([shards, batch.column(1).to_numpy()])
        cut = int(np.searchsorted(shards, shards[-1])) if len(shards) else 0
        if cut >= _BLOCK:
            yield codes[:cut], shards[:cut]
            codes, shards = codes[cut:], shards[cut:]
    if len(codes):
        yield codes, shards


def _band_bounds(bits: int, bands: int) -> list[tuple[int, int]]:
    return [(bits * i // bands, bits * (i + 1) // bands) for i in range(bands)]


def near_links(codes: DataFrame, radius: int = 2, crowded: int = 50_000) -> DataFrame:
    """Links ``(a, b)`` that connect all codes within ``radius`` bits.

    ``codes`` has one column of distinct longs. A shard with more than
    ``crowded`` codes is dealt out again by the value of further bands of the
    other bits, of which one must be equal as well; so no shard grows without
    bound and no link is lost.
    """
    code = codes.columns[0]
    bands = _band_bounds(64, radius + 1)

    def value(low: int, high: int) -> F.Column:
        return F.shiftrightunsigned(F.col(code), low).bitwiseAND(F.lit((1 << (high - low)) - 1))

    def rest(low: int, high: int) -> list[F.Column]:
        """Values of the bands of the bits outside ``low`` to ``high``."""
        turned = F.shiftrightunsigned(F.col(code), high % 64) if high < 64 else F.lit(0).cast("long")
        others = F.shiftleft(turned, low).bitwiseOR(F.col(code).bitwiseAND(F.lit((1 << low) - 1)))
        return [F.shiftrightunsigned(others, i).bitwiseAND(F.lit((1 << (j - i)) - 1))
                for i, j in _band_bounds(64 - high + low, radius + 1)]

    dealt = codes.select(code, F.explode(F.array(*[
        F.struct(F.lit(n).alias("band"), value(*b).alias("value"), F.array(*rest(*b)).alias("rest"))
        for n, b in enumerate(bands)])).alias("s")).select(code, "s.*")
    full = dealt.groupBy("band", "value").count().filter(F.col("count") > crowded).select(
        "band", "value", F.lit(True).alias("full"))
    finer = (dealt.join(full, ["band", "value"], "left")
             .select(code, "band", "value", F.posexplode(F.when(F.col("full"), F.col("rest")).otherwise(
                 F.array(F.lit(-1).cast("long")))).alias("part", "rest"))
             .withColumn("shard", F.xxhash64("band", "value", "part", "rest")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, shards in _whole_shards(batches):
            a, b = _spanning_links(some, shards, radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return (finer.select(F.col(code).alias("code"), "shard").repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(search, "a long, b long"))


def _marked(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with the fingerprint ``code`` in place of ``text``."""
    def compute(column: pa.Array) -> list[pa.Array]:
        codes = np.array([fingerprint(t, shingle) for t in as_bytes(column)], dtype=np.uint64)
        return [pa.array(codes.view(np.int64))]

    return stage(with_columns(docs, "text", "code long", compute, drop_source=True), "fingerprints")


def _rooted(codes: DataFrame, radius: int) -> DataFrame:
    """``codes``, one row for each fingerprint, with the ``root`` of its group."""
    roots = connected_components(near_links(codes.select("code"), radius))
    return codes.join(roots, codes["code"] == roots["node"], "left").select(
        *[codes[c] for c in codes.columns], F.coalesce("root", "code").alias("root"))


def groups(docs: DataFrame, *, text: str = "text", key: str = "doc_id", shingle: int = 3,
           radius: int = 2) -> DataFrame:
    """``(key, code, component_id)`` for every row of ``docs``.

    ``code`` is the fingerprint as a signed long. ``component_id`` is the
    least key of the group, null only if every key of the group is null.
    Repeated rows each keep their place in the same group. Texts without a
    word (null ones too) share fingerprint 0.
    """
    marked = _marked(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle)
    placed = _rooted(marked.groupBy("code").agg(F.min("key").alias("least")), radius)
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    found = placed.join(least, "root").select("code", "component_id")
    return marked.join(found, "code").select(F.col("key").alias(key), "code", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, *, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id.

    A row is known by its id and two hashes of its text, so unrelated texts
    that share an id, or have none, each stay. Rows that agree in all of these
    count as copies: one of them stays.
    """
    key = ["doc_id", "h1", "h2"]
    named = [F.col("doc_id"), F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2")]
    least = F.struct(F.col("doc_id").isNull().alias("unnamed"), *key, "copies")
    codes = (_marked(docs.select(*named, "text"), shingle).groupBy("code", *key).agg(F.count("*").alias("copies"))
             .groupBy("code").agg(F.min(least).alias("first")))
    first = _rooted(codes, radius).groupBy("root").agg(F.min("first").alias("first")).select("first.*").alias("f")
    packed = docs.select(F.struct("*").alias("row"), *named).alias("d")
    kept = packed.join(first, [F.col(f"d.{k}").eqNullSafe(F.col(f"f.{k}")) for k in key]).select("d.*", "f.copies")
    single = kept.filter("copies = 1")
    repeated = kept.filter("copies > 1").dropDuplicates(key)
    return single.unionByName(repeated).select("row.*")
