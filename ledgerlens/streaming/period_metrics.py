"""Structured Streaming forms of the per-period metrics.

Each micro-batch is first reduced to what can be added up later: counts and
sums per window, or the distinct payers and contracts of a window. It adds
them to those of the days that it touches, and writes these days anew under its
own id; an index names the newest part of every day. The same batch then derives
the rows of closed windows and upserts them into the metric store. A window is
closed once its end lies ``delay`` before the newest event of all inputs. So a
batch reads one part for each day that it touches or closes, however many came
before it.

Nothing is kept in streaming state, so no row comes too late: one that arrives
after its window was closed corrects the stored total. A batch that is replayed
after a failure starts from the index before it and replaces its own parts, so a restart from the checkpoint neither
loses nor double counts rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ..constants import CATEGORY_TYPES, CRYPTO_TYPES, DEV_TYPES, HCS_TOTAL_TYPES, HFS_TYPES, HSCS_TYPES
from ..constants import HTS_TYPES, OTHER_TYPES, SUCCESS
from ..functions.keys import is_ecdsa, is_ed25519
from ..functions.periods import FIXED_NS, MONTHS, NOMINAL_SECONDS, add_periods, bucket_start
from ..plans.store import MetricStore
from ..sources.schemas import CONTRACT_RESULT, METRIC, TXN

STREAM_PERIODS = ("minute", "hour", "day")
DAY_NS = FIXED_NS["day"]
MAX_FILES = 1000


class Streamed(NamedTuple):
    """The metric store after the stream, and the stream's own rows."""

    store: MetricStore
    rows: DataFrame


def stream_source_path(path: str) -> str:
    """File streams list a folder or a glob; a table stored as a single
    ``x.parquet`` file becomes the glob ``x.parque[t]``, which matches only it."""
    return path[:-1] + "[t]" if path.endswith(".parquet") else path


def _events(spark: SparkSession, path: str, schema: StructType, period: str, max_files: int) -> DataFrame:
    """The table as a stream, with the start of each row's window."""
    if period not in STREAM_PERIODS:
        raise ValueError(f"streams use minute, hour or day windows, not {period!r}")
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(stream_source_path(path))
    at = F.col("consensus_timestamp")
    return rows.withColumn("start_ns", at - F.pmod(at, F.lit(FIXED_NS[period])))


def _follow(events: DataFrame, store: MetricStore, work_dir: str, period: str, delay_ns: int,
            reduce: Callable[[DataFrame], DataFrame], rows_of: Callable[[DataFrame, int], DataFrame], *,
            keys: tuple[str, ...] = (), every_window: bool = False) -> Streamed:
    """Drive ``events`` to the end of the available input.

    ``reduce`` turns a batch into partial rows with ``start_ns``, ``newest_ns`` and
    any of ``keys``; their flags can be combined and their other columns added up.
    ``rows_of`` turns partial rows into ``name, start_ns, total`` up to the end of
    the last closed window; it gets only the days that the batch touches or closes,
    unless ``every_window``.
    """
    spark, step = events.sparkSession, FIXED_NS[period]
    results, held = f"{work_dir}/rows", {"store": store}

    def merged(parts: DataFrame) -> DataFrame:
        own = ["start_ns", *keys]
        highest = {"newest_ns"} | {f.name for f in parts.schema if f.dataType == BooleanType()}
        return parts.groupBy(*own).agg(*[(F.max(c) if c in highest else F.sum(c)).alias(c)
                                         for c in parts.columns if c not in own])

    def batch(df: DataFrame, batch_id: int) -> None:
        reduced = reduce(df)
        schema = reduced.schema
        before = _index(spark, work_dir, batch_id - 1)
        incoming = f"{work_dir}/incoming/batch={batch_id}"
        reduced.write.mode("overwrite").parquet(incoming)
        fresh = spark.read.schema(schema).parquet(incoming)
        day = F.expr(f"start_ns div {DAY_NS}")
        touched = {r["day"]: r["newest"] for r in fresh.groupBy(day.alias("day")).agg(F.max("newest_ns").alias("newest")).collect()}
        old = [path for d, (path, _) in before.items() if d in touched]
        whole = merged(spark.read.schema(schema).parquet(*old).unionByName(fresh)) if old else fresh
        part = f"{work_dir}/parts/batch={batch_id}"
        whole.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(part)
        index = before | {d: (f"{part}/day={d}", max(newest, before.get(d, ("", 0))[1])) for d, newest in touched.items()}
        spark.createDataFrame([(d, *v) for d, v in index.items()], _INDEX).coalesce(1).write.mode("overwrite").parquet(
            f"{work_dir}/index/batch={batch_id}")

        closed, until = _closed_until(before, delay_ns, step), _closed_until(index, delay_ns, step)
        needed = [path for d, (path, _) in index.items() if every_window or (
            d * DAY_NS < until and (d in touched or (d + 1) * DAY_NS > closed))]
        stored = spark.read.schema(schema).parquet(*needed) if needed else spark.createDataFrame([], schema)
        rows = rows_of(stored if every_window else stored.filter(F.col("start_ns") + step <= until), until)
        rows.select("name", F.lit(period).alias("period"), "start_ns", (F.col("start_ns") + step).alias("end_ns"),
                    F.col("total").cast("long")).write.mode("overwrite").parquet(f"{results}/batch={batch_id}")
        held["store"] = held["store"].upsert(spark.read.schema(METRIC).parquet(f"{results}/batch={batch_id}"))

    (events.writeStream.foreachBatch(batch).option("checkpointLocation", f"{work_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    if not _exists(spark, results):
        return Streamed(held["store"], spark.createDataFrame([], METRIC))
    written = spark.read.schema(StructType([*METRIC, StructField("batch", LongType())])).parquet(results)
    rows = written.groupBy("name", "period", "start_ns", "end_ns").agg(F.max_by("total", "batch").alias("total"))
    # Without new input, the given store still gets what earlier runs found.
    return Streamed(store.upsert(rows) if held["store"] is store else held["store"], rows)


_INDEX = "day long, path string, newest long"


def _index(spark: SparkSession, work_dir: str, batch_id: int) -> dict[int, tuple[str, int]]:
    """After a batch, the newest part of each day and the day's newest event."""
    path = f"{work_dir}/index/batch={batch_id}"
    rows = spark.read.schema(_INDEX).parquet(path).collect() if _exists(spark, path) else []
    return {r["day"]: (r["path"], r["newest"]) for r in rows}


def _closed_until(index: dict[int, tuple[str, int]], delay_ns: int, step: int) -> int:
    return (max(newest for _, newest in index.values()) - delay_ns) // step * step if index else 0


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _counts(series: dict[str, tuple[int, ...] | None]) -> list[Column]:
    return [(F.count("*") if types is None else F.count_if(F.col("type").isin(*types))).alias(name)
            for name, types in series.items()]


def _newest() -> Column:
    return F.max("consensus_timestamp").alias("newest_ns")


_NEW_SERIES = {"new_transactions": None, **{f"new_{k}_transactions": v for k, v in CATEGORY_TYPES.items()}}


def stream_period_metrics(
    spark: SparkSession, txn_path: str, store: MetricStore, work_dir: str, period: str = "hour",
    delay_ns: int = 30 * DAY_NS, max_files: int = MAX_FILES,
) -> Streamed:
    """Stream transactions into the counts, category counts, fees, mean fee and
    throughput of closed windows, and upsert them into the store."""
    fee, sums = F.col("charged_tx_fee"), ["network_fee", "fee_pos_sum", "fee_pos_n"]

    def reduce(df: DataFrame) -> DataFrame:
        return df.groupBy("start_ns").agg(
            _newest(), *_counts(_NEW_SERIES), F.sum(fee).alias("network_fee"),
            F.sum(F.when(fee > 0, fee)).alias("fee_pos_sum"), F.count_if(fee > 0).alias("fee_pos_n"))

    def rows_of(parts: DataFrame, _until: int) -> DataFrame:
        whole = parts.groupBy("start_ns").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in [*_NEW_SERIES, *sums]])
        values = whole.select(
            "start_ns", *[F.col(c).cast("long").alias(c) for c in [*_NEW_SERIES, "network_fee"]],
            F.when(F.col("fee_pos_n") > 0, F.expr("(2 * fee_pos_sum + fee_pos_n) div (2 * fee_pos_n)")).cast("long")
            .alias("avg_network_fee"),
            F.bround(F.col("new_transactions") / F.lit(NOMINAL_SECONDS[period]), 0).cast("long").alias("network_tps"))
        rows = values.unpivot("start_ns", [c for c in values.columns if c != "start_ns"], "name", "total")
        # Category series appear only for windows that have such rows.
        return rows.filter(F.when(F.col("name").startswith("new_"), F.col("total") > 0)
                           .when(F.col("name") == "avg_network_fee", F.col("total").isNotNull()).otherwise(True))

    return _follow(_events(spark, txn_path, TXN, period, max_files), store, work_dir, period, delay_ns, reduce, rows_of)


def stream_metric_rollup(
    spark: SparkSession, txn_path: str, store: MetricStore, work_dir: str, period: str = "month",
    delay_ns: int = 30 * DAY_NS, max_files: int = MAX_FILES,
) -> Streamed:
    """Stream transactions into day windows and add those up to closed calendar
    months, quarters or years; both go into the store. Means, rates and distinct
    counts can't be added up and are left out."""
    if period not in MONTHS:
        raise ValueError(f"days are rolled up to month, quarter or year, not {period!r}")
    days = stream_period_metrics(spark, txn_path, store, work_dir, "day", delay_ns, max_files)
    index = f"{work_dir}/index"
    newest = spark.read.parquet(index).agg(F.max("newest")).first()[0] if _exists(spark, index) else None
    rows = days.rows.filter(F.col("name").isin(*_NEW_SERIES, "network_fee")).groupBy(
        "name", F.lit(period).alias("period"), bucket_start("start_ns", period).alias("start_ns")).agg(
        F.sum("total").alias("total")).select(
        "name", "period", "start_ns", add_periods("start_ns", period, 1).alias("end_ns"), "total").filter(
        F.col("end_ns") <= F.lit((newest or 0) - delay_ns))
    return Streamed(days.store.upsert(rows), rows)


def stream_active_accounts(
    spark: SparkSession, txn_path: str, contract_result_path: str, entity: DataFrame, store: MetricStore,
    work_dir: str, period: str = "hour", delay_ns: int = 30 * DAY_NS, max_files: int = MAX_FILES,
) -> Streamed:
    """Exact distinct developer payers, active contracts, ECDSA payers and
    ED25519 payers per closed window, upserted into the store.

    Entities are joined to the distinct payers of a window, never to raw rows.
    """
    payers = _events(spark, txn_path, TXN, period, max_files).select(
        "start_ns", "consensus_timestamp", F.col("payer_account_id").alias("id"), F.lit(False).alias("contract"),
        ((F.col("result") == SUCCESS) & F.col("type").isin(*DEV_TYPES)).alias("developer"))
    # Failed executions count for the newest event, but name no contract.
    contracts = _events(spark, contract_result_path, CONTRACT_RESULT, period, max_files).select(
        "start_ns", "consensus_timestamp", F.when(F.col("transaction_result") == SUCCESS, F.col("contract_id")).alias("id"),
        F.lit(True).alias("contract"), F.lit(False).alias("developer"))
    is_account = (F.col("type") == "ACCOUNT") & F.col("created_timestamp").isNotNull()
    accounts = entity.select(
        "id", (F.col("type") != "CONTRACT").alias("non_contract"),
        (is_account & F.col("key").isNotNull() & F.coalesce(is_ecdsa(), F.lit(False))).alias("ecdsa"),
        (is_account & F.coalesce(is_ed25519(), F.lit(False))).alias("ed25519"))

    def reduce(df: DataFrame) -> DataFrame:
        return df.groupBy("start_ns", "contract", "id").agg(_newest(), F.max("developer").alias("developer"))

    def rows_of(parts: DataFrame, _until: int) -> DataFrame:
        keys = parts.groupBy("start_ns", "contract", "id").agg(F.max("developer").alias("developer"))
        named = F.array_compact(F.array(
            F.when(F.col("developer") & F.col("non_contract"), F.lit("active_developer_accounts")),
            F.when(F.col("ecdsa"), F.lit("active_ecdsa_accounts")),
            F.when(F.col("ed25519"), F.lit("active_ed25519_accounts"))))
        found = keys.filter("NOT contract").join(accounts, "id").select("start_ns", F.explode(named).alias("name"))
        used = keys.filter("contract AND id IS NOT NULL").select("start_ns", F.lit("active_smart_contracts").alias("name"))
        return found.unionByName(used).groupBy("name", "start_ns").agg(F.count("*").alias("total"))

    return _follow(payers.unionByName(contracts), store, work_dir, period, delay_ns, reduce, rows_of,
                   keys=("contract", "id"))


RUNNING_SERIES = {
    "total_transactions": None,
    "total_crypto_transactions": CRYPTO_TYPES,
    "total_hcs_transactions": HCS_TOTAL_TYPES,
    "total_hfs_transactions": HFS_TYPES,
    "total_hscs_transactions": HSCS_TYPES,
    "total_hts_transactions": HTS_TYPES,
    "total_other_transactions": OTHER_TYPES,
}


def stream_running_totals(
    spark: SparkSession, txn_path: str, store: MetricStore, work_dir: str, period: str = "hour",
    delay_ns: int = 30 * DAY_NS, max_files: int = MAX_FILES,
) -> Streamed:
    """Running transaction totals per closed window, carried forward from the
    last stored total of each series before the first window.

    Every window up to the last closed one has a row, also an empty one. A late
    row raises all later totals, so each batch sums the windows' counts anew;
    those are one row per window.
    """
    step, names, stored = FIXED_NS[period], list(RUNNING_SERIES), store.read()

    def reduce(df: DataFrame) -> DataFrame:
        return df.groupBy("start_ns").agg(_newest(), *_counts(RUNNING_SERIES))

    def rows_of(parts: DataFrame, until: int) -> DataFrame:
        first = parts.agg(F.min("start_ns")).first()[0]
        windows = 0 if first is None else max((until - first) // step, 0)
        counts = parts.groupBy("start_ns").agg(*[F.sum(n).alias(n) for n in names]).unpivot("start_ns", names, "name", "n")
        base = (stored.filter((F.col("period") == period) & F.col("name").isin(*names) & (F.col("end_ns") <= (first or 0)))
                .groupBy("name").agg(F.max_by("total", "end_ns").alias("base")))
        grid = spark.range(windows).select((F.lit(first or 0) + F.col("id") * step).alias("start_ns"),
                                           F.explode(F.array(*map(F.lit, names))).alias("name"))
        order = Window.partitionBy("name").orderBy("start_ns").rowsBetween(Window.unboundedPreceding, 0)
        return grid.join(counts, ["name", "start_ns"], "left").join(base, "name", "left").select(
            "name", "start_ns", (F.coalesce("base", F.lit(0)) + F.coalesce(F.sum("n").over(order), F.lit(0))).alias("total"))

    return _follow(_events(spark, txn_path, TXN, period, max_files), store, work_dir, period, delay_ns, reduce, rows_of,
                   every_window=True)
