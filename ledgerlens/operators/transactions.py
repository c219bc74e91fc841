"""Transaction counts: per period, per service category, and running totals.

All category series come from a single scan of the transaction table that
aggregates ``(bucket)`` with one conditional count per category, then
unpivots to named series, instead of one scan per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import (
    CATEGORY_TYPES,
    CRYPTO_TYPES,
    DEFAULT_END_NS,
    DEFAULT_NOW_NS,
    DEFAULT_SPLIT_PAYER,
    DEFAULT_START_NS,
    HCS_TOTAL_TYPES,
    HCS_TYPES,
    HFS_TYPES,
    HSCS_TYPES,
    HTS_TYPES,
    LEDGER_ACTIVITY_START_NS,
    OTHER_TYPES,
)
from ..functions.periods import HOUR_NS, NOMINAL_SECONDS, add_periods, bucket_start, bucket_start_value, check_period
from ..functions.series import close_at, finish, in_window, running_total, spine


def new_transactions(
    txn: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """Transactions per period, any type and result; the last range ends at ``end``."""
    check_period(period)
    agg = (
        txn.filter(in_window("consensus_timestamp", start, end))
        .groupBy(bucket_start("consensus_timestamp", period).alias("start_ns"))
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return finish(close_at(agg, end))


def _category_counts(txn: DataFrame, period: str, series: dict[str, tuple[int, ...] | None],
                     cond) -> DataFrame:
    """One scan: count per bucket for each named type set (None = all types),
    unpivoted to ``(name, start_ns, n)``. A row counts once, or as many times as
    its ``transactions`` column says (see :func:`.rollup.as_transactions`)."""
    times = F.col("transactions") if "transactions" in txn.columns else F.lit(1)
    aggs = [
        F.coalesce(F.sum(times if types is None else F.when(F.col("type").isin(*types), times)), F.lit(0)).alias(name)
        for name, types in series.items()
    ]
    wide = (
        txn.filter(cond)
        .groupBy(bucket_start("consensus_timestamp", period).alias("start_ns"))
        .agg(*aggs)
    )
    return wide.unpivot("start_ns", list(series), "name", "n")


NEW_CATEGORY_SERIES = {f"new_{k}_transactions": v for k, v in CATEGORY_TYPES.items()}


def new_category_transactions(
    txn: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """Transactions per period for each service category as six named
    series. Every series except the message one keeps only buckets that
    start inside ``[start, end)``."""
    check_period(period)
    long = _category_counts(txn, period, NEW_CATEGORY_SERIES,
                            in_window("consensus_timestamp", start, end)).filter(F.col("n") > 0)
    clipped = (F.col("name") == "new_hcs_transactions") | (
        (F.col("start_ns") >= F.lit(int(start))) & (F.col("start_ns") < F.lit(int(end)))
    )
    out = close_at(long.filter(clipped).withColumnRenamed("n", "total"), end, ["name"])
    return finish(out, named=True)


TXN_BUCKET_SERIES = ("new_transactions", "network_fee", "avg_network_fee", "network_tps",
                     *NEW_CATEGORY_SERIES)


def period_transaction_metrics(
    txn: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """All per-bucket transaction series from one scan: new_transactions,
    network_fee, avg_network_fee, network_tps and the six category series,
    each exactly as its own query defines it, as named series."""
    check_period(period)
    fee = F.col("charged_tx_fee")
    wide = (
        txn.filter(in_window("consensus_timestamp", start, end))
        .groupBy(bucket_start("consensus_timestamp", period).alias("start_ns"))
        .agg(
            F.count(F.lit(1)).alias("new_transactions"),
            F.sum(fee).alias("network_fee"),
            F.sum(F.when(fee > 0, fee.cast("decimal(38,0)"))).alias("pos_sum"),
            F.count(F.when(fee > 0, fee)).alias("pos_n"),
            *[F.count_if(F.col("type").isin(*t)).alias(n) for n, t in NEW_CATEGORY_SERIES.items()],
        )
    )
    return named_transaction_metrics(wide, period, start, end)


def named_transaction_metrics(sums: DataFrame, period: str, start: int, end: int) -> DataFrame:
    """The series of TXN_BUCKET_SERIES from their sums per bucket."""
    wide = sums.select(
        "start_ns", "new_transactions", "network_fee",
        F.when(F.col("pos_n") > 0, F.expr("(2 * pos_sum + pos_n) div (2 * pos_n)")).cast("long")
        .alias("avg_network_fee"),
        F.bround(F.col("new_transactions").cast("decimal(38,0)")
                 / F.lit(NOMINAL_SECONDS[period]).cast("decimal(12,0)"), 0).cast("long").alias("network_tps"),
        *NEW_CATEGORY_SERIES,
    )
    long = wide.unpivot("start_ns", list(TXN_BUCKET_SERIES), "name", "total")
    in_range = (F.col("start_ns") >= F.lit(int(start))) & (F.col("start_ns") < F.lit(int(end)))
    keep = (
        F.when(F.col("name") == "avg_network_fee", F.col("total").isNotNull())
        .when(F.col("name") == "new_hcs_transactions", F.col("total") > 0)
        .when(F.col("name").startswith("new_") & (F.col("name") != "new_transactions"),
              (F.col("total") > 0) & in_range)
        .otherwise(F.lit(True))
    )
    return finish(close_at(long.filter(keep), end, ["name"]), named=True)


RESUMED_SERIES = {
    "total_transactions": None,
    "total_crypto_transactions": CRYPTO_TYPES,
    "total_hcs_transactions": HCS_TOTAL_TYPES,
}


def stored_base(store: DataFrame, names: list[str], period: str, before: int) -> DataFrame:
    """Per name, the total of the stored row of this period whose ``end_ns``
    is the greatest at or before ``before``; names without such a row are
    absent and count from 0."""
    base = (
        store.filter(F.col("name").isin(*names) & (F.col("period") == period)
                     & (F.col("end_ns") <= F.lit(int(before))))
        .groupBy("name")
        .agg(F.max_by("total", "end_ns").alias("base"))
    )
    return base.select("name", F.coalesce("base", F.lit(0)).cast("long").alias("base"))


def total_transactions_resumed(
    txn: DataFrame, store: DataFrame, period: str = "day",
    start: int = LEDGER_ACTIVITY_START_NS, end: int = DEFAULT_END_NS,
    series: dict[str, tuple[int, ...] | None] | None = None,
) -> DataFrame:
    """Running totals resumed from the latest stored total: counts of
    ``start <= t < end`` per bucket over a gap-free spine, added to the
    stored base. Buckets starting in ``[start, end)`` are returned."""
    check_period(period)
    series = series or RESUMED_SERIES
    spark: SparkSession = txn.sparkSession
    cond = (F.col("consensus_timestamp") >= F.lit(int(start))) & (
        F.col("consensus_timestamp") < F.lit(int(end))
    )
    counts = _category_counts(txn, period, series, cond)
    grid = spine(spark, start, end, period).select(
        "start_ns", F.explode(F.array(*[F.lit(n) for n in series])).alias("name"))
    filled = grid.join(counts, ["name", "start_ns"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    cum = running_total(filled, "n", "run", ["name"]).join(
        stored_base(store, list(series), period, start), "name", "left"
    )
    out = cum.withColumn("total", F.coalesce("base", F.lit(0)) + F.col("run")).filter(
        (F.col("start_ns") >= F.lit(int(start))) & (F.col("start_ns") < F.lit(int(end)))
    )
    out = out.withColumn("end_ns", F.least(add_periods("start_ns", period, 1), F.lit(int(end))))
    return finish(out, named=True)


FULL_TOTAL_SERIES = {
    "total_hfs_transactions": HFS_TYPES,
    "total_hscs_transactions": HSCS_TYPES,
    "total_hts_transactions": HTS_TYPES,
    "total_other_transactions": OTHER_TYPES,
    "total_transactions_full": None,
    "total_crypto_transactions_full": CRYPTO_TYPES,
    "total_hcs_transactions_full": HCS_TYPES,
}


def total_category_transactions(
    txn: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
    series: dict[str, tuple[int, ...] | None] | None = None,
) -> DataFrame:
    """Running totals over all history up to ``end``: count per bucket, then
    accumulate, then keep buckets starting in ``[start, end)``. Empty buckets
    are absent."""
    check_period(period)
    series = series or FULL_TOTAL_SERIES
    counts = _category_counts(txn, period, series,
                              F.col("consensus_timestamp") <= F.lit(int(end))).filter(F.col("n") > 0)
    cum = running_total(counts, "n", "total", ["name"]).filter(
        (F.col("start_ns") >= F.lit(int(start))) & (F.col("start_ns") < F.lit(int(end)))
    )
    return finish(close_at(cum, end, ["name"]), named=True)


SPLIT_PREFIXES = ("", "atma_", "other_")


def hourly_payer_split(
    txn: DataFrame, payer: int = DEFAULT_SPLIT_PAYER, start: int = LEDGER_ACTIVITY_START_NS,
    now: int = DEFAULT_NOW_NS,
) -> DataFrame:
    """Six gap-free hourly series from one scan: transaction counts and fees,
    overall, for one payer (``atma_`` prefix) and for all other payers
    (``other_`` prefix). Hours are half-open, run from the hour of ``start``
    up to and including the current partial hour, and an empty hour has
    count 0 and NULL fees. Returns store rows."""
    spark = txn.sparkSession
    first = bucket_start_value(start, "hour")
    if first < start:
        first += HOUR_NS
    # Hours h with start <= h < now; the last may be partial.
    last = bucket_start_value(now - 1, "hour")
    if last < first:
        return spark.createDataFrame([], "name string, period string, start_ns long, end_ns long, total long")
    mine = F.col("payer_account_id") == F.lit(int(payer))
    fee = F.col("charged_tx_fee")
    agg = (
        txn.filter((F.col("consensus_timestamp") >= F.lit(int(first)))
                   & (F.col("consensus_timestamp") < F.lit(int(last + HOUR_NS))))
        .groupBy(bucket_start("consensus_timestamp", "hour").alias("start_ns"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(fee).alias("transaction_fees"),
            F.count_if(mine).alias("atma_transactions"),
            F.sum(F.when(mine, fee)).alias("atma_transaction_fees"),
            F.count_if(~mine).alias("other_transactions"),
            F.sum(F.when(~mine, fee)).alias("other_transaction_fees"),
        )
    )
    hours = spine(spark, first, last, "hour").join(agg, "start_ns", "left")
    counts = [f"{p}transactions" for p in SPLIT_PREFIXES]
    fees = [f"{p}transaction_fees" for p in SPLIT_PREFIXES]
    filled = hours.select(
        "start_ns",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        *[F.col(c).cast("long").alias(c) for c in fees],
    )
    long = filled.unpivot("start_ns", counts + fees, "name", "total")
    return long.select(
        "name", F.lit("hour").alias("period"), "start_ns",
        (F.col("start_ns") + F.lit(HOUR_NS)).alias("end_ns"), F.col("total").cast("long"),
    )


# Reference SQL (DuckDB) for the default arguments (period day).
NEW_TRANSACTIONS_SQL = """
SELECT start_ns, coalesce(lead(start_ns) OVER (ORDER BY start_ns), 1767225600000000000) AS end_ns, total
FROM (
  SELECT consensus_timestamp - consensus_timestamp % 86400000000000 AS start_ns, count(*) AS total
  FROM txn WHERE consensus_timestamp BETWEEN 0 AND 1767225600000000000 GROUP BY 1)
"""

_CATEGORY_CASES_SQL = """
  SELECT 'crypto' AS c, unnest([10, 11, 12, 13, 14, 15, 48, 49]) AS type
  UNION ALL SELECT 'hcs', unnest([24, 25, 26, 27])
  UNION ALL SELECT 'hfs', unnest([16, 17, 18, 19])
  UNION ALL SELECT 'hscs', unnest([7, 8, 9, 22, 50])
  UNION ALL SELECT 'hts', unnest([29, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 45, 46, 47, 53, 57, 58, 59, 60])
  UNION ALL SELECT 'other', unnest([20, 21, 23, 28, 42, 43, 44, 51, 52, 54, 55, 56, 65])
"""

NEW_CATEGORY_TRANSACTIONS_SQL = f"""
WITH cat AS ({_CATEGORY_CASES_SQL}),
n AS (
  SELECT 'new_' || c || '_transactions' AS name,
         t.consensus_timestamp - t.consensus_timestamp % 86400000000000 AS start_ns, count(*) AS total
  FROM txn t JOIN cat USING (type)
  WHERE t.consensus_timestamp BETWEEN 0 AND 1767225600000000000
  GROUP BY 1, 2)
SELECT name, start_ns,
       coalesce(lead(start_ns) OVER (PARTITION BY name ORDER BY start_ns), 1767225600000000000) AS end_ns, total
FROM n
WHERE name = 'new_hcs_transactions' OR (start_ns >= 0 AND start_ns < 1767225600000000000)
"""

TOTAL_CATEGORY_TRANSACTIONS_SQL = f"""
WITH cat AS (
  SELECT 'total_' || c || '_transactions' AS name, type FROM ({_CATEGORY_CASES_SQL}) WHERE c IN ('hfs', 'hscs', 'hts', 'other')
  UNION ALL SELECT 'total_transactions_full', type FROM (SELECT DISTINCT type FROM txn)
  UNION ALL SELECT 'total_crypto_transactions_full', type FROM ({_CATEGORY_CASES_SQL}) WHERE c = 'crypto'
  UNION ALL SELECT 'total_hcs_transactions_full', type FROM ({_CATEGORY_CASES_SQL}) WHERE c = 'hcs'),
n AS (
  SELECT name, t.consensus_timestamp - t.consensus_timestamp % 86400000000000 AS start_ns, count(*) AS n
  FROM txn t JOIN cat USING (type) WHERE t.consensus_timestamp <= 1767225600000000000 GROUP BY 1, 2),
c AS (SELECT name, start_ns, CAST(sum(n) OVER (PARTITION BY name ORDER BY start_ns) AS BIGINT) AS total FROM n)
SELECT name, start_ns,
       coalesce(lead(start_ns) OVER (PARTITION BY name ORDER BY start_ns), 1767225600000000000) AS end_ns, total
FROM c WHERE start_ns >= 0 AND start_ns < 1767225600000000000
"""

TOTAL_TRANSACTIONS_RESUMED_SQL = """
WITH names AS (
  SELECT * FROM (VALUES ('total_transactions'), ('total_crypto_transactions'), ('total_hcs_transactions')) v(name)),
days AS (
  SELECT 1704067200000000000 + i * 86400000000000 AS start_ns
  FROM range(0, (1767225600000000000 - 1704067200000000000) // 86400000000000 + 1) r(i)),
counts AS (
  SELECT name, consensus_timestamp - consensus_timestamp % 86400000000000 AS start_ns, count(*) AS n
  FROM txn, names
  WHERE consensus_timestamp >= 1704067200000000000 AND consensus_timestamp < 1767225600000000000
    AND (name = 'total_transactions'
         OR (name = 'total_crypto_transactions' AND type IN (10, 11, 12, 13, 14, 15, 48, 49))
         OR (name = 'total_hcs_transactions' AND type IN (27, 28, 29)))
  GROUP BY 1, 2),
base AS (
  SELECT name, arg_max(total, end_ns) AS base FROM metric
  WHERE period = 'day' AND end_ns <= 1704067200000000000 GROUP BY 1),
grid AS (
  SELECT n.name, d.start_ns, coalesce(c.n, 0) AS n
  FROM names n CROSS JOIN days d LEFT JOIN counts c ON c.name = n.name AND c.start_ns = d.start_ns)
SELECT g.name, g.start_ns, least(g.start_ns + 86400000000000, 1767225600000000000) AS end_ns,
       CAST(coalesce(b.base, 0) + sum(g.n) OVER (PARTITION BY g.name ORDER BY g.start_ns) AS BIGINT) AS total
FROM grid g LEFT JOIN base b USING (name)
WHERE g.start_ns >= 1704067200000000000 AND g.start_ns < 1767225600000000000
"""
