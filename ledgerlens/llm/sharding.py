"""Placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is a prime. The shards take turns, each claiming its next free slot, until
the table is full. A row's key is hashed to a slot, and the slot names its
shard. Shards get nearly equal numbers of slots, and when a shard is added or
removed, few rows move between the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_dir

SLOTS = 65537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot.

    ``slots`` is a prime and at least the number of shards; a hundred times as
    many keep the shares within about one percent of each other.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, one at least")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)) or slots < 2:
        raise ValueError("slots must be a prime, and no fewer than the shards")
    place = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    skip = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % slots
            table[place[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def placed(rows: DataFrame, key: Sequence[str | Column], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``.

    The key is one or more columns; rows with equal keys share a shard, and a
    null is a value like any other unless a later column tells the rows apart.
    The table goes to the executors as one constant array, and its size depends
    on ``slots`` alone.
    """
    table = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",").cast("array<int>")
    names = F.split(F.lit("\n".join(shards)), "\n")
    slot = F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")
    taken = {"slot", "shard"}
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in taken], slot.alias("slot")).select(
        "*", F.get(names, F.get(table, F.col("slot"))).alias("shard"))


def write_shards(placed_rows: DataFrame, path: str) -> None:
    """Write one folder for each shard. Spark splits the rows of a shard that
    is too large for one task into several files."""
    placed_rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """Write all documents to their shards; return each one's slot and shard.

    Documents are placed by id, those without one by their text.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = f"{run_dir(spark, 'llm')}/shards"
    key = [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text"))]
    write_shards(placed(docs, key, [f"shard-{i:05d}" for i in range(shards)]), path)
    written = T.StructType([docs.schema["doc_id"], T.StructField("slot", T.IntegerType()), T.StructField("shard", T.StringType())])
    return spark.read.schema(written).parquet(path)
