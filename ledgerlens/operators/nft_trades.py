"""History of NFT sales, one row per sale and NFT."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import DEFAULT_END_NS, DEFAULT_START_NS, MINT_TYPE, SUCCESS
from ..functions.json import json_elements

_MOVE = "token_id string, serial_number string, sender_account_id string, receiver_account_id string"


def nft_trade_history(txn: DataFrame, crypto_transfer: DataFrame, token: DataFrame,
                      start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS) -> DataFrame:
    """Every sale with ``start < t < end``: seller, buyer, the NFT's share of the
    price and its previous one, how long the seller held it, and whether the buyer
    had sold it before.

    A sale is a successful transaction other than a mint that moves NFTs and credits
    somebody; credits to the treasuries of the collections it moves aren't part of
    the price. Moves without a sale count for the time held."""
    listed = txn.filter((F.col("result") == SUCCESS) & F.col("nft_transfer").isNotNull()).select(
        F.col("consensus_timestamp").alias("t"), (F.col("type") == MINT_TYPE).alias("mint"),
        json_elements(F.col("nft_transfer")).alias("moves"))

    def whole(name: str):
        return F.when(F.col(f"m.{name}").rlike(r"^\s*-?\d+\s*$"), F.col(f"m.{name}")).try_cast("long").alias(name)

    elements = listed.select("t", "mint", F.size("moves").alias("n"), F.posexplode("moves").alias("place", "text")).select(
        "t", "mint", "n", "place", F.from_json("text", _MOVE).alias("m")).select(
        "t", "mint", "n", "place", *[whole(c.split()[0]) for c in _MOVE.split(", ")])
    traded = (F.col("t") > start) & (F.col("t") < end) & ~F.col("mint")
    treasuries = token.select("token_id", F.col("treasury_account_id").alias("treasury"))
    # Each sale once, with the treasuries of all collections it moves, then with what it credits.
    sales = elements.filter(traded).select("t", "n", "token_id").distinct().join(treasuries, "token_id", "left").groupBy("t", "n").agg(
        F.collect_set("treasury").alias("treasuries"))
    credits = crypto_transfer.filter(F.col("amount") > 0).select(F.col("consensus_timestamp").alias("t"), "entity_id", "amount")
    value = F.sum(F.when(~F.array_contains("treasuries", F.col("entity_id")), F.col("amount").cast("decimal(38,0)")))
    prices = sales.join(credits, "t").groupBy("t", "n").agg(F.coalesce(value, F.lit(0)).alias("value")).select(
        "t", (F.col("value").cast("double") / F.col("n")).alias("price"))

    nft = ["token_id", "serial_number"]
    moves = elements.filter("token_id IS NOT NULL AND serial_number IS NOT NULL").groupBy("t", *nft).agg(
        F.max_by(F.struct("sender_account_id", "receiver_account_id"), "place").alias("m"))
    own = Window.partitionBy(*nft).orderBy("t")
    history = moves.join(prices, "t", "left").select(
        "t", *nft, F.col("m.sender_account_id").alias("seller_id"), F.col("m.receiver_account_id").alias("buyer_id"), "price",
        F.last("price", ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, -1)).alias("previous_price"),
        (F.col("t") - F.lag("t").over(own)).alias("held_ns"))
    sold = history.filter("price IS NOT NULL")
    first_sold = sold.groupBy(*nft, F.col("seller_id").alias("buyer_id")).agg(F.min("t").alias("sold_ns"))
    return sold.join(first_sold, [*nft, "buyer_id"], "left").select(
        F.col("t").alias("consensus_timestamp"), *nft, "seller_id", "buyer_id", "price", "previous_price", "held_ns",
        F.coalesce(F.col("sold_ns") <= F.col("t"), F.lit(False)).alias("bought_back"))


NFT_TRADE_HISTORY_SQL = """
WITH e AS (
  SELECT t, mint, len(arr) AS n, i, TRY_CAST(arr[i]->>'token_id' AS BIGINT) AS token_id,
         TRY_CAST(arr[i]->>'serial_number' AS BIGINT) AS serial_number,
         TRY_CAST(arr[i]->>'sender_account_id' AS BIGINT) AS s, TRY_CAST(arr[i]->>'receiver_account_id' AS BIGINT) AS b
  FROM (SELECT consensus_timestamp AS t, type = 37 AS mint, from_json(nft_transfer, '["JSON"]') AS arr FROM txn
        WHERE result = 22 AND nft_transfer IS NOT NULL AND json_valid(nft_transfer) AND json_type(nft_transfer) = 'ARRAY'),
       LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS i)),
prices AS (
  SELECT s.t, sum(CASE WHEN c.entity_id IN (SELECT treasury_account_id FROM token JOIN e x USING (token_id) WHERE x.t = s.t)
                       THEN 0 ELSE c.amount END) / s.n AS price
  FROM (SELECT DISTINCT t, n FROM e WHERE NOT mint AND t > 0 AND t < 1767225600000000000) s
  JOIN crypto_transfer c ON c.consensus_timestamp = s.t AND c.amount > 0 GROUP BY s.t, s.n),
m AS (SELECT t, token_id, serial_number, arg_max({'s': s, 'b': b}, i) AS m FROM e
      WHERE token_id IS NOT NULL AND serial_number IS NOT NULL GROUP BY 1, 2, 3),
h AS (
  SELECT m.t, token_id, serial_number, m.m.s AS s, m.m.b AS b, price,
         m.t - lag(m.t) OVER (PARTITION BY token_id, serial_number ORDER BY m.t) AS held
  FROM m LEFT JOIN prices USING (t))
SELECT t, token_id, serial_number, s, b, price,
       lag(price) OVER (PARTITION BY token_id, serial_number ORDER BY t) AS previous, held,
       EXISTS (SELECT 1 FROM h x WHERE x.price IS NOT NULL AND x.token_id = h.token_id AND x.serial_number = h.serial_number
               AND x.t <= h.t AND x.s = h.b) AS back
FROM h WHERE price IS NOT NULL
"""
