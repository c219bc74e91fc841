"""Connected components of a graph too large for one machine.

Each pass replaces links by links to smaller nodes: first every node sends
its greater neighbours to its least neighbour, then its smaller ones. The
links end as one star per component with the least node in the middle. Work
per pass is a few aggregations and joins on the links; no component is ever
gathered in one place: the links of a node are dealt to up to ``PARTS`` tasks,
since the node in the middle may have a large part of them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage


PARTS = 64


def _with_least(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``links`` with the least neighbour ``root`` of ``a``, and ``(a, root)``
    once for every node."""
    dealt = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    least = (dealt.groupBy("a", "part").agg(F.min("b").alias("root"))
             .groupBy("a").agg(F.min("root").alias("root"), F.collect_list("part").alias("parts")))
    return dealt.join(least.select("a", "root", F.explode("parts").alias("part")), ["a", "part"]), least


def _greater_to_least(links: DataFrame) -> DataFrame:
    both, _ = _with_least(links.union(links.select("b", "a")))
    return both.filter("b > a").select(F.col("b").alias("a"), F.least("a", "root").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    found, least = _with_least(links)
    moved = found.filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", "root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots themselves.

    ``links`` has two columns of comparable ids, in any order and repeated at
    will; links of a node to itself and nulls are ignored. ``root`` is the
    least node that can be reached.
    """
    a, b = links.columns
    links = stage(links.filter(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        links = stage(_smaller_to_least(_greater_to_least(links)), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
