"""Released supply, exchange price and market capitalisation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import (
    DEFAULT_END_NS,
    DEFAULT_START_NS,
    PRICE_SCALE,
    RELEASED_BEFORE_HISTORY,
    TOTAL_SUPPLY_END_NS,
    TOTAL_SUPPLY_START_NS,
    TOTAL_SUPPLY_TINYBAR,
    TREASURY_RANGES,
)
from ..functions.periods import PERIODS, bucket_start, bucket_start_value, check_period
from ..functions.series import close_at, close_open, finish, in_window, running_total


def is_treasury(c: str = "entity_id"):
    return reduce(lambda a, b: a | b, [F.col(c).between(lo, hi) for lo, hi in TREASURY_RANGES])


def hbar_total_released(
    crypto_transfer: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """The supply released before recorded history minus the running net
    flow of the treasury accounts since time 0. Buckets from the bucket of
    ``start`` on are returned; the last range ends at ``end``."""
    check_period(period)
    flow = (
        crypto_transfer.filter(in_window("consensus_timestamp", 0, end) & is_treasury())
        .groupBy(bucket_start("consensus_timestamp", period).alias("start_ns"))
        .agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("flow"))
    )
    cum = running_total(flow, "flow", "net").withColumn(
        "total", F.lit(RELEASED_BEFORE_HISTORY).cast("decimal(38,0)") - F.col("net")
    ).filter(F.col("start_ns") >= F.lit(bucket_start_value(max(start, 0), period)))
    return finish(close_at(cum, end))


def hourly_treasury_flow(crypto_transfer: DataFrame, end: int = DEFAULT_END_NS) -> DataFrame:
    """Net treasury flow per hour ``(start_ns, flow)`` over ``[0, end]``: the
    one scan of the transfer legs from which every period's released supply
    can be rolled up."""
    return (
        crypto_transfer.filter(in_window("consensus_timestamp", 0, end) & is_treasury())
        .groupBy(bucket_start("consensus_timestamp", "hour").alias("start_ns"))
        .agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("flow"))
    )


def hbar_total_released_from_flow(
    hourly_flow: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """:func:`hbar_total_released` from hourly flows (every period is a union
    of whole hours); ``hourly_flow`` must cover ``[0, end]``."""
    check_period(period)
    flow = hourly_flow.groupBy(bucket_start("start_ns", period).alias("start_ns")).agg(
        F.sum("flow").alias("flow"))
    cum = running_total(flow, "flow", "net").withColumn(
        "total", F.lit(RELEASED_BEFORE_HISTORY).cast("decimal(38,0)") - F.col("net")
    ).filter(F.col("start_ns") >= F.lit(bucket_start_value(max(start, 0), period)))
    return finish(close_at(cum, end))


def avg_usd_conversion(
    candles: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
    lookback_minutes: int | None = None,
) -> DataFrame:
    """Mean close price x 10^5 per period over the candles of all venues
    (pooled, equal weight), rounded half away from zero. ``candles`` is
    the output of :func:`ledgerlens.sources.feeds.exchange_candles`.
    ``lookback_minutes`` keeps only one-minute candles opening within that
    many minutes before ``end``, as a live fetch of the latest candles would."""
    check_period(period)
    if lookback_minutes is not None:
        start = max(int(start), int(end) - int(lookback_minutes) * 60 * 10**9)
    scaled = candles.select(
        (F.col("open_time_ms") * F.lit(1_000_000)).alias("t"),
        (F.col("close_price") * F.lit(PRICE_SCALE)).alias("p"),
    ).filter(in_window("t", start, end))
    agg = scaled.groupBy(bucket_start("t", period).alias("start_ns")).agg(
        F.sum("p").alias("s"), F.count("p").alias("n")
    )
    # round(s / n) half away from zero, for non-negative prices:
    # (2s + n) div 2n, an exact integral division on decimals.
    total = F.expr("CAST((2 * s + n) div (2 * n) AS BIGINT)")
    return finish(close_open(agg.select("start_ns", total.alias("total"))))


def hbar_market_cap(
    store: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
    align: str = "identical",
) -> DataFrame:
    """Market cap in US cents from stored price (x 10^5 USD) and released
    supply (tinybar) rows with the same period and an identical range whose
    upper bound is in ``[start, end]``: round(price x supply / 10^11), exact.

    Supply ranges stretch over quiet periods, so identical ranges can be
    rare; ``align="asof"`` instead pairs each price range with the latest
    supply range starting at or before it (supply carried forward)."""
    check_period(period)
    if align not in ("identical", "asof"):
        raise ValueError("align is 'identical' or 'asof'")
    window = (F.col("period") == period) & in_window("end_ns", start, end)
    price = store.filter(window & (F.col("name") == "avg_usd_conversion")).select(
        "start_ns", "end_ns", F.col("total").alias("price"))
    if align == "identical":
        supply = store.filter(window & (F.col("name") == "hbar_total_released")).select(
            "start_ns", "end_ns", F.col("total").alias("supply"))
        joined = price.join(supply, ["start_ns", "end_ns"])
    else:
        # As-of pairing by one ordered pass over both series (one row per
        # bucket each): the last supply seen at or before each price start.
        supply = store.filter((F.col("period") == period) & (F.col("name") == "hbar_total_released")
                              & (F.col("start_ns") <= F.lit(int(end)))).select(
            "start_ns", F.lit(None).cast("long").alias("end_ns"), F.lit(None).cast("long").alias("price"),
            F.col("total").alias("supply"), F.lit(0).alias("side"))
        both = price.select("start_ns", "end_ns", "price", F.lit(None).cast("long").alias("supply"),
                            F.lit(1).alias("side")).unionByName(supply)
        w = Window.orderBy("start_ns", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        joined = both.withColumn("supply", F.last("supply", ignorenulls=True).over(w)).filter(
            (F.col("side") == 1) & F.col("supply").isNotNull()).select("start_ns", "end_ns", "price", "supply")
    x = F.col("price").cast("decimal(19,0)") * F.col("supply").cast("decimal(19,0)")
    joined = joined.withColumn("x", x)
    half_up = F.expr(
        "CAST(CASE WHEN x >= 0 THEN (x + 50000000000) div 100000000000 "
        "ELSE -((-x + 50000000000) div 100000000000) END AS BIGINT)"
    )
    return finish(joined.withColumn("total", half_up)).orderBy("start_ns", "end_ns")


def hbar_total_supply_rows(spark) -> DataFrame:
    """The fixed total supply, one store row per period."""
    rows = [("hbar_total_supply", p, TOTAL_SUPPLY_START_NS, TOTAL_SUPPLY_END_NS, TOTAL_SUPPLY_TINYBAR)
            for p in PERIODS]
    return spark.createDataFrame(rows, "name string, period string, start_ns long, end_ns long, total long")


# Reference SQL (DuckDB) for the default arguments (period day).
HBAR_TOTAL_RELEASED_SQL = """
WITH f AS (
  SELECT consensus_timestamp - consensus_timestamp % 86400000000000 AS start_ns, sum(amount)::HUGEINT AS flow
  FROM crypto_transfer
  WHERE consensus_timestamp BETWEEN 0 AND 1767225600000000000
    AND (entity_id = 2 OR entity_id = 42 OR entity_id BETWEEN 44 AND 71 OR entity_id BETWEEN 73 AND 87
         OR entity_id BETWEEN 99 AND 100 OR entity_id BETWEEN 200 AND 349 OR entity_id BETWEEN 400 AND 750)
  GROUP BY 1)
SELECT start_ns, coalesce(lead(start_ns) OVER (ORDER BY start_ns), 1767225600000000000) AS end_ns,
       CAST(351871530222399283 - sum(flow) OVER (ORDER BY start_ns) AS BIGINT) AS total
FROM f
"""

HBAR_MARKET_CAP_SQL = """
SELECT p.start_ns, p.end_ns,
       CAST(CASE WHEN p.total::HUGEINT * s.total >= 0
                 THEN (p.total::HUGEINT * s.total + 50000000000) // 100000000000
                 ELSE -((-(p.total::HUGEINT * s.total) + 50000000000) // 100000000000) END AS BIGINT) AS total
FROM metric p JOIN metric s ON p.start_ns = s.start_ns AND p.end_ns = s.end_ns
WHERE p.name = 'avg_usd_conversion' AND s.name = 'hbar_total_released' AND p.period = 'day' AND s.period = 'day'
  AND p.end_ns BETWEEN 0 AND 1767225600000000000
ORDER BY 1, 2
"""
