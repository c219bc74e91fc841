"""Ledger tables laid out by UTC day.

Each run writes the days whose rows changed to a new version folder, one folder
per day in it, and a manifest that names the version of every day. So a time range
is read from its own days only, late rows lie with their day, and an unchanged
ledger writes nothing. Replaced days stay where they were, for readers that still
use an older manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import DAY_NS
from ..sources.ledger import Ledger
from ..sources.schemas import TABLES
from .versions import next_version, read_newest, replace_table

DAILY_TABLES = ("txn", "crypto_transfer", "contract_result", "token_transfer", "erc_token_transfer", "topic_message",
                "contract_log")
MANIFEST = ["table_name", "day", "row_count", "repeated_rows", "first_ns", "last_ns"]


def _day(c: str = "consensus_timestamp"):
    return F.expr(f"date_from_unix_date(CAST(({c} - pmod({c}, {DAY_NS})) div {DAY_NS} AS INT))")


def day_counts(rows: DataFrame, name: str) -> DataFrame:
    """What each day of a table holds: the manifest's columns, and ``content``,
    which changes with the rows but not with their order.

    Equal rows meet under a hash of all columns; ties are told apart by the rows."""
    columns = rows.columns
    return (rows.groupBy(*columns).agg(F.count("*").alias("n"))
            .groupBy(_day().alias("day")).agg(
                F.sum("n").alias("row_count"), (F.sum("n") - F.count("*")).alias("repeated_rows"),
                F.min("consensus_timestamp").alias("first_ns"), F.max("consensus_timestamp").alias("last_ns"),
                F.sum(F.xxhash64("n", *columns).cast("decimal(38,0)")).alias("content"))
            .select(F.lit(name).alias("table_name"), "*"))


def store_by_day(ledger: Ledger, root: str, names: tuple[str, ...] = DAILY_TABLES) -> DataFrame:
    """Bring the tables under ``root`` up to date with the ledger; return the
    manifest, with the ``content`` and ``version`` of each day."""
    spark, old = ledger.spark, read_newest(ledger.spark, f"{root}/manifest")
    parts = []
    for name in names:
        rows = ledger.table(name).filter(F.col("consensus_timestamp").isNotNull())
        now = replace_table(day_counts(rows, name), f"{root}/counts/{name}")
        if old is None:
            now = now.withColumn("version", F.lit(None).cast("string"))
        else:
            now = now.join(old.filter(F.col("table_name") == name).select("day", "row_count", "content", "version"),
                           ["day", "row_count", "content"], "left")
        changed = now.filter("version IS NULL").select("day")
        if not changed.isEmpty():
            version = next_version(f"{root}/{name}")
            # The days are few; a large day is written by several tasks.
            (rows.withColumn("day", _day()).join(changed, "day", "left_semi").hint("rebalance", "day")
             .write.partitionBy("day").parquet(version))
            now = now.withColumn("version", F.coalesce("version", F.lit(version)))
        parts.append(now.select(*MANIFEST, "content", "version"))
    manifest = parts[0]
    for part in parts[1:]:
        manifest = manifest.unionByName(part)
    return replace_table(manifest.coalesce(1), f"{root}/manifest")


def read_days(spark: SparkSession, root: str, name: str, start: int, end: int) -> DataFrame:
    """Rows of a stored table with ``start <= consensus_timestamp < end``, from the
    folders of these days alone."""
    manifest = read_newest(spark, f"{root}/manifest")
    days = [] if manifest is None else manifest.filter(
        (F.col("table_name") == name) & (F.col("first_ns") < end) & (F.col("last_ns") >= start)).select("day", "version").collect()
    schema = TABLES[name]
    if not days:
        return spark.createDataFrame([], schema)
    at = F.col("consensus_timestamp")
    return spark.read.schema(schema).parquet(*[f"{r['version']}/day={r['day']}" for r in days]).filter(
        (at >= start) & (at < end))


STORE_LEDGER_BY_DAY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, CAST(make_date(1970, 1, 1) + CAST(t // 86400000000000 AS INT) AS DATE) AS day,
       count(*) AS row_count, count(*) - count(DISTINCT r) AS repeated_rows, min(t) AS first_ns, max(t) AS last_ns
FROM (SELECT consensus_timestamp AS t, {name} AS r FROM {name}) GROUP BY 2""" for name in DAILY_TABLES)
