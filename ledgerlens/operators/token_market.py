"""Daily market history of quoted native fungible tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import DEFAULT_NOW_NS
from ..functions.periods import DAY_NS


def native_token_market_history(
    token: DataFrame, spot_price: DataFrame, candles: DataFrame, now: int = DEFAULT_NOW_NS,
) -> DataFrame:
    """Price, trading volume and market capitalisation per token and UTC day.

    Prices come from the hourly candles of the token's most liquid source and
    are carried over days without trades; volumes cover all sources. The days
    run from the source's first priced candle to the last day that ended by
    ``now``. The stored supply serves for every day.
    """
    quality = F.struct(F.col("liquidity_hbar").isNotNull(), "liquidity_hbar", "consensus_timestamp")
    best = Window.partitionBy("token_id").orderBy(quality.desc(), "source")
    source = spot_price.withColumn("place", F.row_number().over(best)).filter("place = 1").select(
        "token_id", F.col("source").alias("price_source"))
    supply = F.col("total_supply") / F.pow(F.lit(10.0), F.coalesce("decimals", F.lit(0)))
    tokens = token.filter((F.col("type") == "FUNGIBLE_COMMON") & (F.col("total_supply") > 0)).select(
        "token_id", F.col("name").alias("token_name"), supply.alias("supply")).join(source, "token_id")

    start = F.col("start_ns")
    priced = (F.col("source") == F.col("price_source")) & F.col("close_usd").isNotNull()
    traded = (
        candles.filter((F.col("period") == "hour") & (F.col("end_ns") <= F.lit(int(now))))
        .join(tokens.select("token_id", "price_source"), "token_id")
        .groupBy("token_id", F.expr(f"CAST((start_ns - pmod(start_ns, {DAY_NS})) div {DAY_NS} AS INT)").alias("day"))
        .agg(F.max_by(F.when(priced, F.col("close_usd")), F.when(priced, start)).alias("close_usd"),
             F.sum("volume_usd").alias("volume_usd"))
    )
    last_day = int(now) // DAY_NS - 1
    first = traded.filter("close_usd IS NOT NULL").groupBy("token_id").agg(F.min("day").alias("first_day"))
    days = first.filter(F.col("first_day") <= last_day).select(
        "token_id", F.explode(F.sequence("first_day", F.lit(last_day))).alias("day"))
    so_far = Window.partitionBy("token_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    close = F.last("close_usd", ignorenulls=True).over(so_far)
    return days.join(traded, ["token_id", "day"], "left").withColumn("close_usd", close).join(tokens, "token_id").select(
        "token_id", F.date_from_unix_date("day").alias("day"), "token_name", "price_source",
        F.col("close_usd").cast("double"), F.coalesce("volume_usd", F.lit(0)).cast("double").alias("volume_usd"),
        (F.col("supply") * F.col("close_usd")).cast("double").alias("market_cap_usd"))


# Reference SQL (DuckDB) for the default time.
NATIVE_TOKEN_MARKET_HISTORY_SQL = """
WITH q AS (
  SELECT token_id, source FROM dex_spot_price
  QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY liquidity_hbar DESC NULLS LAST,
                             consensus_timestamp DESC, source) = 1),
k AS (SELECT t.*, q.source FROM token t JOIN q USING (token_id) WHERE type = 'FUNGIBLE_COMMON' AND total_supply > 0),
c AS (SELECT *, start_ns // 86400000000000 AS d FROM dex_candle
      WHERE period = 'hour' AND end_ns <= 1767225600000000000),
p AS (
  SELECT token_id, d, arg_max(close_usd, start_ns) AS close FROM c JOIN k USING (token_id, source)
  WHERE close_usd IS NOT NULL GROUP BY 1, 2),
v AS (SELECT token_id, d, sum(volume_usd) AS volume FROM c GROUP BY 1, 2),
g AS (SELECT token_id, unnest(range(min(d), 20454)) AS d FROM p GROUP BY 1),
f AS (
  SELECT g.token_id, g.d, CAST(
    (SELECT arg_max(p.close, p.d) FROM p WHERE p.token_id = g.token_id AND p.d <= g.d) AS DOUBLE) AS close FROM g)
SELECT f.token_id, DATE '1970-01-01' + CAST(f.d AS INTEGER) AS day, k.name AS token_name, k.source AS price_source,
       f.close AS close_usd, coalesce(v.volume, 0)::DOUBLE AS volume_usd,
       k.total_supply / pow(10, coalesce(k.decimals, 0)) * f.close AS market_cap_usd
FROM f JOIN k USING (token_id) LEFT JOIN v ON v.token_id = f.token_id AND v.d = f.d
"""
