"""Network revenue in US dollars, each fee at the price of its own moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import TINYBAR_PER_HBAR
from ..functions.periods import DAY_NS, MINUTE_NS


def prices_by_minute(candles: DataFrame, until: int) -> DataFrame:
    """For each minute from the first closed candle to ``until``, the prices that
    hold in it: ``minute`` and ``prices``, an array of ``from_ns, price`` by time.

    One-minute candles of all venues are few, whatever the number of transactions;
    the window over them has one row per opening time."""
    points = candles.filter("close_price IS NOT NULL").groupBy("open_time_ms").agg(
        F.avg(F.col("close_price").cast("double")).alias("price")).select(
        (F.col("open_time_ms") * 1_000_000 + MINUTE_NS).alias("from_ns"), "price").filter(F.col("from_ns") <= until)
    following = F.lead("from_ns", 1, until + 1).over(Window.orderBy("from_ns"))
    return (points.withColumn("to_ns", following)
            .select("from_ns", "price", F.explode(F.sequence(F.expr(f"from_ns div {MINUTE_NS}"),
                                                             F.expr(f"(to_ns - 1) div {MINUTE_NS}"))).alias("minute"))
            .groupBy("minute").agg(F.sort_array(F.collect_list(F.struct("from_ns", "price"))).alias("prices")))


def network_revenue_usd(txn: DataFrame, candles: DataFrame) -> DataFrame:
    """Per UTC day and transaction type: ``transactions``, ``fee_tinybar``,
    ``fee_usd`` and ``unpriced_tinybar``, the fees from before the first price.

    A price holds from the end of its candle until a later candle ends. Nearly all
    minutes have one price, or one before and one after a moment in it."""
    until = txn.agg(F.max("consensus_timestamp")).first()[0] or 0
    at, fee = F.col("consensus_timestamp"), F.coalesce("charged_tx_fee", F.lit(0))
    rows = txn.select("type", at, fee.alias("fee"), F.expr(f"consensus_timestamp div {MINUTE_NS}").alias("minute"))
    known = rows.join(prices_by_minute(candles, until), "minute", "left").withColumn(
        "price", F.element_at(F.filter("prices", lambda p: p["from_ns"] <= at), -1)["price"])
    return known.groupBy(F.expr(f"date_from_unix_date(CAST(consensus_timestamp div {DAY_NS} AS INT))").alias("day"), "type").agg(
        F.count("*").alias("transactions"), F.sum("fee").alias("fee_tinybar"),
        F.coalesce(F.sum(F.col("fee") / TINYBAR_PER_HBAR * F.col("price")), F.lit(0.0)).alias("fee_usd"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("fee"))), F.lit(0)).cast("long").alias("unpriced_tinybar"))
