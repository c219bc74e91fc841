"""Where accounts got their first funds from, followed to the origin.

Every account points to its first funder. The pointers are then followed in steps
that double: an account takes over how far the account it points to has come. So
chains of any length end after a few joins, and no chain is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accounts up to this id belong to the network itself.
SYSTEM_ACCOUNTS = 1000


def first_funders(crypto_transfer: DataFrame) -> DataFrame:
    """``account_id, funder_id, funded_ns`` of each account's earliest credit from
    another account; of several at that time, the one with the smallest payer."""
    credits = crypto_transfer.filter((F.col("entity_id") > SYSTEM_ACCOUNTS) & (F.col("amount") > 0)
                                     & (F.col("payer_account_id") != F.col("entity_id")))
    return credits.groupBy(F.col("entity_id").alias("account_id")).agg(
        F.min(F.struct("consensus_timestamp", "payer_account_id")).alias("first")).select(
        "account_id", F.col("first.payer_account_id").alias("funder_id"), F.col("first.consensus_timestamp").alias("funded_ns"))


def account_funding_origins(crypto_transfer: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every funded account with its ``funder_id``, ``funded_ns``, ``origin_id``,
    ``depth`` (steps to the origin) and ``origin_accounts`` (accounts with it).

    A chain goes on beyond a funder that was funded itself before it funded.
    ``keep`` writes a table and reads it back, so that each step starts from it."""
    first = keep(first_funders(crypto_transfer))
    earlier = first.select(F.col("account_id").alias("funder_id"), F.col("funded_ns").alias("before"))
    chains = keep(first.join(earlier, "funder_id", "left").select(
        "account_id", F.col("funder_id").alias("at"), F.lit(1).alias("depth"),
        F.coalesce(F.col("before") < F.col("funded_ns"), F.lit(False)).alias("goes_on")))
    while not chains.filter("goes_on").isEmpty():
        further = chains.select(F.col("account_id").alias("at"), F.col("at").alias("next"), F.col("depth").alias("more"),
                                F.col("goes_on").alias("still"))
        # Only open chains are joined; a funder of many accounts is one row on the other side.
        moved = chains.filter("goes_on").join(further, "at").select(
            "account_id", F.col("next").alias("at"), (F.col("depth") + F.col("more")).alias("depth"), F.col("still").alias("goes_on"))
        chains = keep(chains.filter("NOT goes_on").unionByName(moved))
    origins = chains.select("account_id", F.col("at").alias("origin_id"), "depth")
    sizes = origins.groupBy("origin_id").agg(F.count("*").alias("origin_accounts"))
    return first.join(origins, "account_id").join(sizes, "origin_id").select(
        "account_id", "funder_id", "funded_ns", "origin_id", F.col("depth").cast("int"), "origin_accounts")


ACCOUNT_FUNDING_ORIGINS_SQL = """
WITH RECURSIVE first AS (
  SELECT entity_id AS a, min({'t': consensus_timestamp, 'p': payer_account_id}) AS f FROM crypto_transfer
  WHERE entity_id > 1000 AND amount > 0 AND payer_account_id <> entity_id GROUP BY 1),
f AS (SELECT a, f.p AS funder, f.t AS t FROM first),
chain AS (
  SELECT a, funder AS top, t, 1 AS depth FROM f
  UNION ALL
  SELECT c.a, f.funder, f.t, c.depth + 1 FROM chain c JOIN f ON f.a = c.top AND f.t < c.t),
o AS (SELECT a, arg_max(top, depth) AS origin, max(depth) AS depth FROM chain GROUP BY a)
SELECT a, funder, t, origin, depth, count(*) OVER (PARTITION BY origin) FROM f JOIN o USING (a)
"""
