"""Merkle manifest of a table, with a proof for every row.

A manifest is a forest of hash trees. The rows of one tree are its leaves in a
given order; eight consecutive nodes become one node of the next level, which is
the SHA-256 of their digests as text, until one node is left. The tops of all
trees, in the order of their names, are the leaves of one more tree, whose top
stands for the whole table.

Proofs are made for whole blocks of leaves at once. A block works out which nodes
its proofs need and its own leaves can't give, each of them once, fetches them by
one join, and derives all nodes in between itself. Only digests travel, and no
task holds more than a block.

Equal rows are leaves of their own. An empty table has no trees, and a null name
is a name that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrow import hashed_fold
from .staging import stage

FANOUT = 8
# Levels that one task builds, and the leaves below them.
LEVELS = 4
BLOCK = FANOUT ** LEVELS
# The tree over the tops of all others; their names start with another sign.
TOP = "*"
_NODE = "tree string, level int, position long, digest string, last boolean"
_PATH = "array<struct<before: string, after: string>>"


def encoded(*values: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and
    the value, or a hyphen for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def tree_name(column: str) -> Column:
    """Names of trees that keep the order of ``column``, with null as the first."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{column}`").cast("string")), F.lit("-"))


def numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``position`` in their tree and ``size``, the tree's leaves.

    Rows are sorted by ranges over all tasks and written with their place in the
    task; the rows of a tree in earlier tasks are added afterwards.
    """
    keys = ["tree", *order, "digest"]
    placed = stage(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("place", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("place", 33)
    parts = placed.groupBy("tree", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    offsets = parts.select(
        "tree", "task", F.sum("rows").over(tree).alias("size"),
        (F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("first")).alias("offset"))
    return (placed.withColumn("task", task).join(offsets, ["tree", "task"])
            .withColumn("position", F.col("place") + F.col("offset")).drop("task", "place", "offset"))


def _parent(digests: Iterable[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _grown(level: int, levels: int):
    def grow(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        digests, first, left = list(block["digest"]), int(block["position"].iloc[0]), int(block["size"].iloc[0])
        rows = []
        for up in range(level + 1, level + levels + 1):
            if left == 1:
                break
            digests = [_parent(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)]
            first, left = first // FANOUT, -(-left // FANOUT)
            rows += [(block["tree"].iloc[0], up, first + i, d, left == 1) for i, d in enumerate(digests)]
        return pd.DataFrame(rows, columns=["tree", "level", "position", "digest", "last"])

    return grow


def grown(leaves: DataFrame) -> DataFrame:
    """All nodes ``(tree, level, position, digest, last)`` of numbered leaves, who
    are level 0 themselves; ``last`` marks the top of a tree."""
    nodes = leaves.select("tree", F.lit(0).alias("level"), "position", "digest", (F.col("size") == 1).alias("last"))
    largest = leaves.agg(F.max("size")).first()[0] or 0
    below, level = leaves.select("tree", "position", "digest", "size"), 0
    while FANOUT ** level < largest:
        built = stage(below.withColumn("block", F.expr(f"position div {BLOCK}")).groupBy("tree", "block")
                      .applyInPandas(_grown(level, LEVELS), _NODE), "nodes")
        nodes = nodes.union(built)
        level += LEVELS
        sizes = leaves.filter("position = 0").select("tree", F.ceil(F.col("size") / FANOUT ** level).alias("size"))
        below = built.filter(F.col("level") == level).join(sizes, "tree").select("tree", "position", "digest", "size")
    return nodes


def missing_nodes(positions: Iterable[int], size: int) -> list[tuple[int, int]]:
    """Level and position of each node that proofs of these leaves need and that
    can't be derived from the leaves themselves."""
    known, level, missing = set(positions), 0, []
    while size > 1:
        runs = {p // FANOUT for p in known}
        missing += [(level, p) for r in sorted(runs) for p in range(r * FANOUT, min(r * FANOUT + FANOUT, size))
                    if p not in known]
        known, level, size = runs, level + 1, -(-size // FANOUT)
    return missing


def _paths(known: dict[tuple[int, int], str], positions: Iterable[int], size: int) -> dict[int, list[tuple[str, str]]]:
    """The proof of each leaf, from the leaves' own digests and the missing nodes."""
    levels, at, sizes = [set(positions)], set(positions), [size]
    while sizes[-1] > 1:
        level, size = len(sizes) - 1, sizes[-1]
        at = {p // FANOUT for p in at}
        for r in at:
            known[level + 1, r] = _parent(known[level, p] for p in range(r * FANOUT, min(r * FANOUT + FANOUT, size)))
        levels.append(at)
        sizes.append(-(-size // FANOUT))
    paths = {0: []}
    for level in range(len(sizes) - 2, -1, -1):
        below = {}
        for p in levels[level]:
            run = range(p // FANOUT * FANOUT, min(p // FANOUT * FANOUT + FANOUT, sizes[level]))
            step = ("".join(known[level, q] for q in run if q < p), "".join(known[level, q] for q in run if q > p))
            below[p] = [step, *paths[p // FANOUT]]
        paths = below
    return paths


def _wanted(block: pd.DataFrame) -> pd.DataFrame:
    one = block.iloc[0]
    rows = [(one["tree"], *node) for node in missing_nodes(block["position"], int(one["size"]))]
    rows += [(TOP, *node) for node in missing_nodes([int(one["place"])], int(one["trees"]))]
    out = pd.DataFrame(rows, columns=["of", "level", "position"])
    return out.assign(tree=one["tree"], block=one["block"])


def _proved(carried: Sequence[str]):
    def prove(block: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame(columns=[*carried, "digest", "subroot", "root", "path"])
        one = block.iloc[0]
        own, top = {(0, p): d for p, d in zip(block["position"], block["digest"])}, {}
        for of, level, position, digest in zip(*[fetched[c] for c in ("of", "level", "position", "node")]):
            (top if of == TOP else own)[level, position] = digest
        top[0, one["place"]] = one["subroot"]
        above = _paths(top, [one["place"]], int(one["trees"]))[one["place"]]
        paths = _paths(own, block["position"], int(one["size"]))
        steps = [[{"before": b, "after": a} for b, a in paths[p] + above] for p in block["position"]]
        return block[[*carried, "digest", "subroot", "root"]].assign(path=steps)

    return prove


def proofs(leaves: DataFrame, order: Sequence[str], carried: Sequence[str]) -> DataFrame:
    """``carried``, ``digest``, ``subroot``, ``root`` and ``path`` for every leaf.

    ``leaves`` has ``tree`` (see :func:`tree_name`), ``digest`` and the columns of
    ``order`` and ``carried``, and no others. Each step of ``path`` holds the digests before and
    after the node in its run, from the leaf up to the root; :func:`folded` puts
    them together.
    """
    leaves = numbered(leaves, order)
    nodes = grown(leaves)
    subroots = numbered(nodes.filter("last").select(F.col("tree").alias("name"), F.lit(TOP).alias("tree"), "digest"),
                        ["name"])
    upper = grown(subroots)
    trees = stage(subroots.join(upper.filter("last").select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("name").alias("tree"), F.col("position").alias("place"), F.col("size").alias("trees"),
        F.col("digest").alias("subroot"), "root"), "trees")
    blocks = leaves.join(trees, "tree").select(
        "tree", F.expr(f"position div {BLOCK}").alias("block"), "position", "size", "digest", "place", "trees",
        "subroot", "root", *carried)
    wanted = (blocks.select("tree", "block", "position", "size", "place", "trees").groupBy("tree", "block")
              .applyInPandas(_wanted, "tree string, block long, of string, level int, position long"))
    found = nodes.union(upper).select(F.col("tree").alias("of"), "level", "position", F.col("digest").alias("node"))
    fetched = wanted.join(found, ["of", "level", "position"])
    kinds = "".join(f"`{c}` {leaves.schema[c].dataType.simpleString()}, " for c in carried)
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(
        _proved(carried), f"{kinds}digest string, subroot string, root string, path {_PATH}")


def folded(digest: str, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(path, F.col(digest), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: str = "path") -> Column:
    """All digests of a proof as one text, level by level."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents with one tree per language, and a check of
    every document against its proof.

    To show that changes are noticed, a third of the documents, chosen by id, is
    checked with its text in lower case: those that had a capital letter fail.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def leaf(text: Column) -> Column:
        return encoded(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.col("doc_id").isNotNull() & (hashed_fold("doc_id", 3) == 0)
    leaves = docs.select(
        tree_name("lang").alias("tree"), "doc_id", leaf(F.col("text")).alias("digest"),
        F.when(changed, leaf(F.translate("text", capitals, capitals.lower()))).alias("changed"))
    return (proofs(leaves, ["doc_id"], ["doc_id", "changed"])
            .withColumn("seen", F.coalesce("changed", "digest"))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                    F.sha2(siblings(), 256).alias("proof_sha256"), folded("seen").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
