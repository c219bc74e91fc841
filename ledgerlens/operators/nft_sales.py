"""NFT collection sales volumes.

A sale is a successful, non-mint transaction that moves NFTs (its JSON
list) and credits at least one account. Its value is what it credits,
except to the treasury of any collection it moves; a collection's share is
the value times its fraction ``k / n`` of the NFTs moved. Shares are summed
exactly - numerators are summed per list length ``n`` first - and rounded
once at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import (
    DEFAULT_COLLECTION_ID,
    DEFAULT_COLLECTION_IDS,
    DEFAULT_END_NS,
    DEFAULT_NOW_NS,
    DEFAULT_RANGE_START_NS,
    DEFAULT_START_NS,
    MINT_TYPE,
    SUCCESS,
)
from ..functions.periods import add_periods_sql, add_periods_value, bucket_start, bucket_start_value, check_period
from ..functions.periods import periods_between
from ..functions.series import close_open, in_window
from ..sources.nft_legs import nft_transfer_legs
from .nft import credits_at


def sale_shares(
    txn: DataFrame, crypto_transfer: DataFrame, token: DataFrame, token_ids: Sequence[int],
    after: int | None, before: int | None, inclusive_after: bool = False,
) -> DataFrame:
    """Per (token_id, sale timestamp t): ``n`` (NFTs moved), ``k`` (NFTs of
    that collection) and ``value`` (credits less those to any moved
    collection's treasury). Sales with ``after < t < before`` (or
    ``after <= t`` when ``inclusive_after``); None leaves a side open.

    Sales whose list doesn't even hold the digits of a requested id are left
    out before the list is parsed. Every other sale's collection rows carry the set of
    treasuries of all collections it moves (a window over the sale's few
    rows), and the credit legs are joined to the requested collections'
    rows once."""
    ids = sorted({int(i) for i in token_ids})
    cond = F.col("nft_transfer").rlike("|".join(map(str, ids))) & (F.col("result") == SUCCESS) & (F.col("type") != MINT_TYPE)
    c = F.col("consensus_timestamp")
    if after is not None:
        cond = cond & ((c >= F.lit(int(after))) if inclusive_after else (c > F.lit(int(after))))
    if before is not None:
        cond = cond & (c < F.lit(int(before)))
    legs = nft_transfer_legs(txn.filter(cond)).withColumnRenamed("consensus_timestamp", "t")
    moved = legs.groupBy("t", "token_id", F.col("total_nfts").alias("n")).agg(F.count(F.lit(1)).alias("k"))
    treasury = token.select("token_id", F.col("treasury_account_id").alias("treasury"))
    per_sale = moved.join(treasury, "token_id", "left").withColumn(
        "treasuries", F.collect_set("treasury").over(Window.partitionBy("t")))
    wanted = per_sale.filter(F.col("token_id").isin(*ids)).select(
        "t", "token_id", "n", "k", "treasuries")
    credits = crypto_transfer.filter(F.col("amount") > 0).select(
        F.col("consensus_timestamp").alias("t"), "entity_id", F.col("amount").cast("decimal(38,0)"))
    # Inner join: a sale needs at least one credit.
    paid = wanted.join(credits, "t").withColumn(
        "kept", F.when(~F.array_contains("treasuries", F.col("entity_id")), F.col("amount")))
    return paid.groupBy("t", "token_id", "n", "k").agg(
        F.coalesce(F.sum("kept"), F.lit(0).cast("decimal(38,0)")).alias("value"))


def exact_share_total(shares: DataFrame, keys: list[str]) -> DataFrame:
    """Round-once sum of ``value * k / n`` per ``keys``: numerators are summed
    per ``n``, whole parts added exactly, and the remainders' fractions
    (each below 1, one per distinct n) added at 20 decimal places."""
    per_n = shares.groupBy(*keys, "n").agg(F.sum(F.col("value") * F.col("k")).alias("num"))
    frac = (F.col("num") % F.col("n")).cast("decimal(38,20)") / F.col("n").cast("decimal(10,0)")
    per_key = per_n.groupBy(*keys).agg(
        F.sum(F.expr("num div n")).alias("whole"), F.sum(frac).alias("frac"))
    return per_key.select(*keys, (F.col("whole") + F.floor(F.col("frac") + F.lit(0.5))).cast("long")
                          .alias("total"))


def nft_collection_sales_volume_total(
    txn: DataFrame, crypto_transfer: DataFrame, token: DataFrame,
    token_ids: Sequence[int] = DEFAULT_COLLECTION_IDS,
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Sales volume of the collections over ``start < t < end`` (both
    exclusive), 0 for known collections without sales, largest first."""
    ids = sorted({int(i) for i in token_ids})
    shares = sale_shares(txn, crypto_transfer, token, ids, start, end)
    totals = exact_share_total(shares, ["token_id"])
    known = token.filter(F.col("token_id").isin(*ids)).select("token_id", F.col("name").alias("collection_name"))
    return (
        known.join(totals, "token_id", "left")
        .select(F.col("token_id").cast("long"), "collection_name",
                F.coalesce("total", F.lit(0)).cast("long").alias("total"))
        .orderBy(F.col("total").desc(), "token_id")
    )


def nft_collection_sales_volume(
    txn: DataFrame, crypto_transfer: DataFrame, token: DataFrame,
    token_ids: Sequence[int] = DEFAULT_COLLECTION_IDS, period: str = "day", row_limit: int = 30,
    now: int = DEFAULT_NOW_NS,
) -> DataFrame:
    """Pro-rata sales volume per collection for the last ``row_limit``
    periods (the current one included), zero-filled."""
    check_period(period)
    last = bucket_start_value(now, period)
    if row_limit <= 0:
        return txn.sparkSession.createDataFrame([], _PER_PERIOD)
    first = add_periods_value(last, period, 1 - int(row_limit))
    return _volume_per_period(txn, crypto_transfer, token, token_ids, period, first, int(row_limit), first, None)


def nft_collection_sales_volume_by_period_range(
    txn: DataFrame, crypto_transfer: DataFrame, token: DataFrame,
    token_ids: Sequence[int] = DEFAULT_COLLECTION_IDS, period: str = "day",
    start: int = DEFAULT_RANGE_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Pro-rata sales volume per collection and calendar period that overlaps
    ``[start, end)``, of the sales in that range, zero-filled."""
    check_period(period)
    if start >= end:
        return txn.sparkSession.createDataFrame([], _PER_PERIOD)
    first = bucket_start_value(int(start), period)
    count = periods_between(first, bucket_start_value(int(end) - 1, period), period)
    return _volume_per_period(txn, crypto_transfer, token, token_ids, period, first, count, start, end)


_PER_PERIOD = "token_id long, collection_name string, nft_period timestamp, total long"


def _volume_per_period(
    txn: DataFrame, crypto_transfer: DataFrame, token: DataFrame, token_ids: Sequence[int], period: str,
    first: int, count: int, after: int, before: int | None,
) -> DataFrame:
    shares = sale_shares(txn, crypto_transfer, token, token_ids, after, before, inclusive_after=True)
    totals = exact_share_total(shares.withColumn("start_ns", bucket_start("t", period)), ["token_id", "start_ns"])
    grid = token.filter(F.col("token_id").isin(*[int(i) for i in token_ids])).select(
        "token_id", F.col("name").alias("collection_name"),
        F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("place"),
    ).withColumn("start_ns", F.expr(add_periods_sql(str(first), period, "place")))
    return (
        grid.join(totals, ["token_id", "start_ns"], "left")
        .select(
            F.col("token_id").cast("long"), "collection_name",
            F.timestamp_micros(F.expr("start_ns div 1000")).alias("nft_period"),
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        )
        .orderBy(F.col("nft_period").desc(), F.col("total").desc(), "token_id")
    )


def nft_collection_sales_volume_legacy(
    nft_history: DataFrame, txn: DataFrame, crypto_transfer: DataFrame,
    token_id: int = DEFAULT_COLLECTION_ID, period: str = "century", excluded: Sequence[int] = (),
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Credits of non-mint transactions that end an ownership interval of
    the collection, counted once per NFT of it moved, leaving out legs whose
    receiver or payer is excluded. Named ``collection_<id>_sales_volume``."""
    check_period(period, allow_century=True)
    ends = (
        nft_history.filter((F.col("token_id") == F.lit(int(token_id))) & in_window("end_ns", start, end))
        .groupBy(F.col("end_ns").alias("t")).agg(F.count(F.lit(1)).alias("m"))
    )
    sales = txn.filter(F.col("type") != MINT_TYPE).select(F.col("consensus_timestamp").alias("t"))
    ends = ends.join(sales, "t", "left_semi")
    legs = crypto_transfer.filter(F.col("amount") > 0)
    ex = sorted({int(i) for i in excluded})
    if ex:
        legs = legs.filter(~F.col("entity_id").isin(*ex) & ~F.col("payer_account_id").isin(*ex))
    credits = credits_at(legs, ends)
    agg = ends.join(credits, "t").groupBy(bucket_start("t", period).alias("start_ns")).agg(
        F.sum(F.col("m") * F.col("credits")).alias("total"))
    out = close_open(agg)
    return out.select(
        F.lit(f"collection_{int(token_id)}_sales_volume").alias("name"), F.lit(period).alias("period"),
        F.col("start_ns").cast("long"), F.col("end_ns").cast("long"), F.col("total").cast("long"),
    )


# Reference SQL (DuckDB) for the default arguments.
_SALES_SQL = """
WITH legs AS (
  SELECT t.consensus_timestamp AS t, m.token_id, len(arr) AS n
  FROM (SELECT consensus_timestamp, from_json(nft_transfer, '[{{"token_id": "BIGINT"}}]') AS arr
        FROM txn
        WHERE nft_transfer IS NOT NULL AND result = 22 AND type <> 37 AND {window}
          AND json_valid(nft_transfer) AND json_type(nft_transfer) = 'ARRAY') t,
       unnest(t.arr) AS u(m)),
moved AS (SELECT t, token_id, n, count(*) AS k FROM legs GROUP BY 1, 2, 3),
credit AS (SELECT consensus_timestamp AS t, entity_id, amount FROM crypto_transfer
           WHERE amount > 0 AND consensus_timestamp IN (SELECT t FROM moved)),
tre AS (SELECT DISTINCT m.t, k.treasury_account_id AS entity_id FROM moved m JOIN token k USING (token_id)),
val AS (SELECT c.t, sum(c.amount)::HUGEINT AS value FROM credit c
        WHERE NOT EXISTS (SELECT 1 FROM tre WHERE tre.t = c.t AND tre.entity_id = c.entity_id) GROUP BY 1),
shares AS (
  SELECT m.token_id, {bucket} AS b, m.n, m.k, coalesce(v.value, 0) AS value
  FROM moved m LEFT JOIN val v USING (t)
  WHERE m.t IN (SELECT t FROM credit) AND m.token_id IN {ids}),
per_n AS (SELECT token_id, b, n, sum(value * k) AS num FROM shares GROUP BY 1, 2, 3),
totals AS (
  SELECT token_id, b, CAST(sum(num // n) + floor(sum((num % n)::DOUBLE / n) + 0.5) AS BIGINT) AS total
  FROM per_n GROUP BY 1, 2)
"""

NFT_COLLECTION_SALES_VOLUME_TOTAL_SQL = _SALES_SQL.format(
    window="consensus_timestamp > 0 AND consensus_timestamp < 1767225600000000000", bucket="0",
    ids="(1310001, 1310003, 1310005)") + """
SELECT k.token_id, k.name AS collection_name, coalesce(t.total, 0) AS total
FROM token k LEFT JOIN totals t USING (token_id)
WHERE k.token_id IN (1310001, 1310003, 1310005)
ORDER BY total DESC, token_id
"""

NFT_COLLECTION_SALES_VOLUME_SQL = _SALES_SQL.format(
    window="consensus_timestamp >= 1764720000000000000", bucket="m.t - m.t % 86400000000000",
    ids="(1310001, 1310003, 1310005)") + """
, days AS (SELECT 1764720000000000000 + i * 86400000000000 AS b FROM range(0, 30) r(i))
SELECT k.token_id, k.name AS collection_name, make_timestamp(d.b // 1000) AS nft_period,
       coalesce(t.total, 0) AS total
FROM token k CROSS JOIN days d LEFT JOIN totals t ON t.token_id = k.token_id AND t.b = d.b
WHERE k.token_id IN (1310001, 1310003, 1310005)
"""

NFT_COLLECTION_SALES_VOLUME_BY_PERIOD_RANGE_SQL = _SALES_SQL.format(
    window="consensus_timestamp >= 1764547200000000000 AND consensus_timestamp < 1767225600000000000",
    bucket="m.t - m.t % 86400000000000", ids="(1310001, 1310003, 1310005)") + """
, days AS (SELECT 1764547200000000000 + i * 86400000000000 AS b FROM range(0, 31) r(i))
SELECT k.token_id, k.name AS collection_name, make_timestamp(d.b // 1000) AS nft_period,
       coalesce(t.total, 0) AS total
FROM token k CROSS JOIN days d LEFT JOIN totals t ON t.token_id = k.token_id AND t.b = d.b
WHERE k.token_id IN (1310001, 1310003, 1310005)
"""

NFT_COLLECTION_SALES_VOLUME_LEGACY_SQL = """
WITH ends AS (
  SELECT end_ns AS t, count(*) AS m FROM nft_history
  WHERE token_id = 1310003 AND end_ns BETWEEN 0 AND 1767225600000000000
    AND end_ns IN (SELECT consensus_timestamp FROM txn WHERE type <> 37)
  GROUP BY 1),
c AS (SELECT consensus_timestamp AS t, sum(amount) AS credits FROM crypto_transfer WHERE amount > 0 GROUP BY 1),
agg AS (SELECT 978307200000000000 AS start_ns, CAST(sum(e.m * c.credits) AS BIGINT) AS total
        FROM ends e JOIN c USING (t) HAVING count(*) > 0)
SELECT 'collection_1310003_sales_volume' AS name, 'century' AS period, start_ns,
       lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, total
FROM agg
"""
