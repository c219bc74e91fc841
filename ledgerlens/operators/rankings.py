"""Token and collection rankings over trailing windows.

Each ranking aggregates per token first, scales every component to [0, 1]
by min-max over the eligible tokens (a constant component scores 0), ranks
on unrounded scores with a total order, and keeps the top ``limit`` rows.
Bounds over all tokens are aggregates that every task computes for its own
tokens first; the tokens themselves are never brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import DEFAULT_NOW_NS, SUCCESS, TINYBAR_PER_HBAR, ZERO_EVM_ADDRESS
from ..session import written_once
from ..sources.nft_legs import nft_transfer_legs

HOUR = 3600 * 10**9
D4 = "decimal(10,4)"


def _scaled(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``<c>_scaled`` = (x - min) / (max - min), 0 when max = min, as
    double, and ``bounds`` with the ``<c>_min`` and ``<c>_max`` behind it.
    ``df`` holds one row per token; it is written first, so that what lies
    before it runs once for the bounds and the scores."""
    df = written_once(df, "ranked_tokens")
    bounds = df.agg(F.struct(*[f(c).cast("double").alias(f"{c}_{f.__name__}") for c in cols for f in (F.min, F.max)]))
    out = df.withColumn("bounds", bounds.scalar())
    for c in cols:
        lo, hi = F.col(f"bounds.{c}_min"), F.col(f"bounds.{c}_max")
        out = out.withColumn(f"{c}_scaled", F.when(hi == lo, F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - lo) / (hi - lo)))
    return out


def _with_places(top: DataFrame, df: DataFrame, places: dict[str, str]) -> DataFrame:
    """Add to the few rows of ``top`` their places among all rows of ``df``:
    for each ``{value: name}``, by value from high to low and ``token_id`` from
    low to high.

    Every row of ``df`` finds how many of the few it comes before; these counts
    add up to the places, so the rows needn't be sorted or moved."""
    few = top.agg(F.collect_list(F.struct("token_id", *places))).scalar()

    def before(value: str):
        return F.size(F.filter("few", lambda x: (F.col(value) > x[value]) | (
            (F.col(value) == x[value]) & (F.col("token_id") < x["token_id"]))))

    ahead = df.select("token_id", *places, few.alias("few")).select(F.explode(F.array(*[
        F.struct(F.lit(value).alias("value"), before(value).alias("n")) for value in places])).alias("ahead"))
    counts = ahead.groupBy("ahead").agg(F.count("*").alias("rows")).agg(
        F.collect_list(F.struct("ahead.value", "ahead.n", "rows"))).scalar()
    out = top.withColumn("counts", counts)
    for value, name in places.items():
        from_last = F.row_number().over(Window.orderBy(value, F.col("token_id").desc()))
        out = out.withColumn("from_last", from_last).withColumn(name, F.aggregate(
            F.filter("counts", lambda x: (x["value"] == value) & (x["n"] >= F.col("from_last"))),
            F.lit(1).cast("long"), lambda total, x: total + x["rows"]).cast("int"))
    return out


def _top(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    """The first ``limit`` rows in ``order`` (a total order), numbered from 1.
    The top-k runs distributed (each partition keeps its best ``limit``
    rows); only those rows are numbered."""
    if limit is None or limit < 0:
        return df.limit(0).withColumn("rank", F.lit(None).cast("int"))
    top = df.orderBy(*order).limit(int(limit))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_fungible_tokens_erc(
    erc_token_transfer: DataFrame, window_hours: int = 720, limit: int | None = 50,
    now: int = DEFAULT_NOW_NS,
) -> DataFrame:
    """ERC-20 tokens scored 0.6 by distinct transactions and 0.4 by distinct
    receivers (other than NULL and the zero address) over
    ``[now - max(h, 1) hours, now]``."""
    lo = int(now) - max(int(window_hours), 1) * HOUR
    ev = erc_token_transfer.filter(
        (F.col("contract_type") == "ERC_20") & F.col("transfer_type").isin("transfer", "mint", "burn")
        & (F.col("consensus_timestamp") >= F.lit(lo)) & (F.col("consensus_timestamp") <= F.lit(int(now))))
    recv = F.col("receiver_evm_address")
    per = ev.groupBy("token_id").agg(
        F.count_distinct("consensus_timestamp").alias("transaction_count"),
        F.count_distinct(F.when(recv.isNotNull() & (recv != F.lit(ZERO_EVM_ADDRESS)), recv)).alias("unique_holders"),
    )
    s = _scaled(per, ["transaction_count", "unique_holders"])
    s = s.withColumn("tx_c", F.col("transaction_count_scaled") * 0.6).withColumn(
        "h_c", F.col("unique_holders_scaled") * 0.4).withColumn("score", F.col("tx_c") + F.col("h_c"))
    top = _top(s, [F.col("score").desc(), F.col("transaction_count").desc(), F.col("token_id")], limit)
    return top.select(
        "rank", F.col("token_id").cast("long"), F.col("transaction_count").cast("long"),
        F.col("unique_holders").cast("long"),
        F.round("transaction_count_scaled", 4).cast(D4).alias("normalized_transactions"),
        F.round("unique_holders_scaled", 4).cast(D4).alias("normalized_holders"),
        F.round("score", 4).cast(D4).alias("composite_score"),
        F.round("tx_c", 4).cast(D4).alias("tx_contribution"),
        F.round("h_c", 4).cast(D4).alias("holders_contribution"),
    ).orderBy("rank")


def _by_key(events: DataFrame, key: str) -> DataFrame:
    """Per key: its events, their summed ``value``, its distinct payers, and the
    share of events paid by the five busiest payers. Events are reduced to one
    row per payer first; everything else follows from those rows."""
    per_payer = events.groupBy(key, "payer").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    busiest = Window.partitionBy(key).orderBy(F.col("n").desc(), "payer")
    return per_payer.withColumn("place", F.row_number().over(busiest)).groupBy(key).agg(
        F.sum("n").alias("events"), F.sum("value").alias("value"), F.count("payer").alias("unique_payers"),
        (F.sum(F.when(F.col("place") <= 5, F.col("n"))) / F.sum("n")).alias("top5_payer_share"))


def top_message_topics(
    topic_message: DataFrame, txn: DataFrame, window_hours: int = 720, limit: int | None = 50,
    now: int = DEFAULT_NOW_NS,
) -> DataFrame:
    """Message topics by messages over ``[now - h hours, now]``, with their
    payers, fees and dependence on the five busiest payers. A message without a
    stored transaction still counts, and adds no fee."""
    at = F.col("consensus_timestamp")
    recent = at.between(F.lit(int(now) - int(window_hours) * HOUR), F.lit(int(now)))
    fees = txn.filter(recent).select("consensus_timestamp", F.col("charged_tx_fee").alias("value"))
    messages = topic_message.filter(recent).select("consensus_timestamp", "topic_id",
                                                   F.col("payer_account_id").alias("payer"))
    topics = _by_key(messages.join(fees, "consensus_timestamp", "left"), "topic_id")
    top = _top(topics, [F.col("events").desc(), F.col("unique_payers").desc(), F.col("topic_id")], limit)
    return top.select("rank", F.col("topic_id").cast("long"), F.col("events").alias("message_count"), "unique_payers",
                      F.col("value").cast("long").alias("total_fee"), "top5_payer_share").orderBy("rank")


def _nft_ranking(per_tx: DataFrame, threshold: float, limit: int | None) -> DataFrame:
    """``per_tx``: (token_id, t, payer, value) with one row per collection and
    transaction. Scores 0.6 by volume and 0.4 by transactions after removing
    collections whose top-five payer share exceeds ``threshold``."""
    per = _by_key(per_tx, "token_id").withColumnsRenamed({"events": "transaction_count", "value": "volume"}).filter(
        F.col("top5_payer_share") <= F.lit(float(threshold)))
    per = per.withColumn("volume_for_score", F.coalesce("volume", F.lit(0)))
    s = _scaled(per, ["volume_for_score", "transaction_count"])
    s = s.withColumn("v_c", F.col("volume_for_score_scaled") * 0.6).withColumn(
        "tx_c", F.col("transaction_count_scaled") * 0.4).withColumn("score", F.col("v_c") + F.col("tx_c"))
    top = _top(s, [F.col("score").desc(), F.col("transaction_count").desc(),
                   F.col("volume").desc_nulls_first(), F.col("token_id")], limit)
    return top.select(
        "rank", F.col("token_id").cast("long"), F.col("transaction_count").cast("long"),
        F.round(F.col("volume") / F.lit(TINYBAR_PER_HBAR), 2).cast("decimal(20,2)").alias("volume_hbar"),
        F.col("unique_payers").cast("long"),
        F.round("top5_payer_share", 4).cast(D4).alias("top5_payer_share"),
        F.round("volume_for_score_scaled", 4).cast(D4).alias("normalized_volume"),
        F.round("transaction_count_scaled", 4).cast(D4).alias("normalized_transactions"),
        F.round("score", 4).cast(D4).alias("composite_score"),
        F.round("v_c", 4).cast(D4).alias("volume_contribution"),
        F.round("tx_c", 4).cast(D4).alias("tx_contribution"),
    ).orderBy("rank")


def top_non_fungible_tokens_erc(
    erc_token_transfer: DataFrame, crypto_transfer: DataFrame, window_hours: int = 720,
    limit: int | None = 50, threshold: float = 1.0, now: int = DEFAULT_NOW_NS,
) -> DataFrame:
    """ERC-721 collections by sales volume (credits to accounts above 1000 in
    the transaction; every collection it touches gets the whole value) and
    transactions, after a top-five-payer concentration filter."""
    lo = int(now) - max(int(window_hours), 1) * HOUR
    ev = erc_token_transfer.filter(
        (F.col("contract_type") == "ERC_721") & F.col("transfer_type").isin("transfer", "mint", "burn")
        & (F.col("consensus_timestamp") >= F.lit(lo)) & (F.col("consensus_timestamp") <= F.lit(int(now))))
    tx = ev.groupBy("token_id", F.col("consensus_timestamp").alias("t")).agg(
        F.min("payer_account_id").alias("payer"))
    ts = tx.select(F.col("t").alias("consensus_timestamp")).distinct()
    value = (crypto_transfer.filter((F.col("amount") > 0) & (F.col("entity_id") > 1000))
             .join(ts, "consensus_timestamp", "left_semi")
             .groupBy(F.col("consensus_timestamp").alias("t"))
             .agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("value")))
    per_tx = tx.join(value, "t", "left").withColumn("value", F.coalesce("value", F.lit(0).cast("decimal(38,0)")))
    return _nft_ranking(per_tx, threshold, limit)


def nft_collection_sale_values(
    txn: DataFrame, crypto_transfer: DataFrame, token: DataFrame, start: int, end: int,
    count_single_sales: bool = False,
) -> DataFrame:
    """One row per (collection, successful NFT transaction in ``[start, end]``,
    mints included): ``token_id, t, payer, value`` where value is the
    transaction's credits except those to that collection's own treasury,
    times k / n (k of the n NFTs moved are the collection's). With
    ``count_single_sales`` False a one-NFT move has a NULL value."""
    sales = txn.filter(F.col("nft_transfer").isNotNull() & (F.col("result") == SUCCESS)
                       & (F.col("consensus_timestamp") >= F.lit(int(start)))
                       & (F.col("consensus_timestamp") <= F.lit(int(end))))
    legs = nft_transfer_legs(sales, keep=("payer_account_id",)).withColumnRenamed("consensus_timestamp", "t")
    moved = legs.groupBy("token_id", "t", F.col("total_nfts").alias("n")).agg(
        F.count(F.lit(1)).alias("k"), F.min("payer_account_id").alias("payer"))
    own = moved.join(token.select("token_id", F.col("treasury_account_id").alias("treasury")), "token_id", "left")
    credits = crypto_transfer.filter(F.col("amount") > 0).select(
        F.col("consensus_timestamp").alias("t"), "entity_id", F.col("amount").cast("decimal(38,0)"))
    # One join of the credit legs to each collection row of their sale.
    paid = own.join(credits, "t", "left").withColumn(
        "kept", F.when(F.col("treasury").isNull() | (F.col("entity_id") != F.col("treasury")), F.col("amount")))
    per = paid.groupBy("token_id", "t", "n", "k", "payer").agg(F.coalesce(F.sum("kept"), F.lit(0)).alias("credits"))
    n = F.col("n") if count_single_sales else F.when(F.col("n") != 1, F.col("n"))
    return per.select("token_id", "t", "payer", (F.col("credits") * F.col("k") / n).alias("value"))


def top_non_fungible_tokens_hts(
    txn: DataFrame, crypto_transfer: DataFrame, token: DataFrame, window_hours: int = 72,
    limit: int | None = 50, threshold: float = 1.0, now: int = DEFAULT_NOW_NS,
    count_single_sales: bool = False,
) -> DataFrame:
    """Native NFT collections by pro-rata sales volume and transactions over
    ``[now - h hours, now]``, after a top-five-payer concentration filter
    (see :func:`nft_collection_sale_values`)."""
    lo = int(now) - int(window_hours) * HOUR
    per_tx = nft_collection_sale_values(txn, crypto_transfer, token, lo, now, count_single_sales)
    names = token.select("token_id", F.col("name").alias("collection_name"))
    ranked = _nft_ranking(per_tx, threshold, limit)
    return ranked.join(names, "token_id", "left").select(*ranked.columns, "collection_name").orderBy("rank")


def top_fungible_tokens_hts(
    token: DataFrame, token_transfer: DataFrame, spot_price: DataFrame, candles: DataFrame,
    window_hours: int = 24, limit: int | None = 50, min_liquidity_hbar: float = 1000.0,
    now: int = DEFAULT_NOW_NS,
) -> DataFrame:
    """Native fungible tokens scored 0.4 by log market cap, 0.4 by log candle
    volume and 0.2 by log transfers over the hours before the current one.

    ``spot_price``: (token_id, source, price_usd, price_hbar, liquidity_hbar,
    consensus_timestamp); ``candles``: (token_id, source, period, start_ns,
    end_ns, open_usd, close_usd, volume_usd). The ``bound_`` columns are those of
    the logarithms, the same in every row."""
    hi = int(now) - int(now) % HOUR
    lo = hi - int(window_hours) * HOUR
    w = Window.partitionBy("token_id").orderBy(
        F.col("liquidity_hbar").desc_nulls_last(), F.col("consensus_timestamp").desc(), F.col("source"))
    quote = spot_price.withColumn("r", F.row_number().over(w)).filter(F.col("r") == 1).drop("r")
    fungible = token.filter((F.col("type") == "FUNGIBLE_COMMON") & (F.col("total_supply") > 0)).select(
        "token_id", "name", "symbol", "decimals", "total_supply")
    cand = quote.filter(F.col("price_usd") > 0).join(fungible, "token_id").select(
        "token_id", "name", "symbol", "source", "price_usd", "price_hbar", "liquidity_hbar",
        F.col("consensus_timestamp").alias("price_ts"),
        (F.col("total_supply").cast("decimal(38,0)") / F.pow(F.lit(10), F.coalesce("decimals", F.lit(0)))
         * F.col("price_usd")).cast("double").alias("market_cap_usd"),
        (F.col("liquidity_hbar") * F.col("price_usd") / F.col("price_hbar")).cast("double").alias("liquidity_usd"),
    )
    hourly = candles.filter((F.col("period") == "hour") & (F.col("start_ns") >= F.lit(lo))
                            & (F.col("start_ns") < F.lit(hi)))
    volume = hourly.groupBy("token_id").agg(F.sum("volume_usd").cast("double").alias("volume_usd"))
    chosen = hourly.join(cand.select("token_id", "source"), ["token_id", "source"]).groupBy("token_id").agg(
        F.min_by("open_usd", "start_ns").alias("first_open"), F.max_by("close_usd", "start_ns").alias("last_close"))
    c = cand.join(volume, "token_id", "left").join(chosen, "token_id", "left").withColumn(
        "volume_usd", F.coalesce("volume_usd", F.lit(0.0)))
    eligible = c.filter(
        (F.coalesce("liquidity_hbar", F.lit(0)) >= F.lit(min_liquidity_hbar))
        & ((F.col("volume_usd") >= 100) | ((F.col("volume_usd") > 0)
                                            & (F.col("market_cap_usd") / F.col("volume_usd") < 50000))))
    tt = token_transfer.filter((F.col("consensus_timestamp") >= F.lit(lo)) & (F.col("consensus_timestamp") < F.lit(hi)))
    activity = tt.join(eligible.select("token_id"), "token_id", "left_semi").groupBy("token_id").agg(
        F.count_distinct("consensus_timestamp").alias("transactions"),
        F.count_distinct("account_id").alias("accounts"))
    e = eligible.join(activity, "token_id", "left").fillna(0, ["transactions", "accounts"]).select(
        "*", F.log1p("market_cap_usd").alias("mc_log"), F.log1p("volume_usd").alias("vol_log"),
        F.log1p(F.col("transactions").cast("double")).alias("tx_log"))
    s = _scaled(e, ["mc_log", "vol_log", "tx_log"])
    s = s.withColumn("score", F.col("mc_log_scaled") * 0.4 + F.col("vol_log_scaled") * 0.4
                     + F.col("tx_log_scaled") * 0.2)
    top = _top(s, [F.col("score").desc(), F.col("volume_usd").desc(), F.col("token_id")], limit)
    top = _with_places(top, s, {"market_cap_usd": "market_cap_rank", "volume_usd": "volume_rank"})
    return top.select(
        "rank", F.col("token_id").cast("long"), "name", "symbol", F.col("source").alias("price_source"),
        F.round("price_usd", 6).alias("price_usd"), F.round("price_hbar", 6).alias("price_hbar"),
        F.round("market_cap_usd", 2).alias("market_cap_usd"), F.round("volume_usd", 2).alias("volume_24h_usd"),
        F.round("liquidity_usd", 2).alias("liquidity_usd"), F.round("liquidity_hbar", 2).alias("liquidity_hbar"),
        F.round(F.try_divide((F.col("last_close") - F.col("first_open")) * 100, F.col("first_open")), 2)
        .cast("double").alias("price_change_pct"),
        F.col("transactions").cast("long"), F.col("accounts").cast("long"),
        "market_cap_rank", "volume_rank",
        F.round("mc_log_scaled", 4).cast(D4).alias("normalized_market_cap"),
        F.round("vol_log_scaled", 4).cast(D4).alias("normalized_volume"),
        F.round("tx_log_scaled", 4).cast(D4).alias("normalized_transactions"),
        F.round(F.col("mc_log_scaled") * 0.4, 4).cast(D4).alias("market_cap_contribution"),
        F.round(F.col("vol_log_scaled") * 0.4, 4).cast(D4).alias("volume_contribution"),
        F.round(F.col("tx_log_scaled") * 0.2, 4).cast(D4).alias("tx_contribution"),
        F.round("score", 4).cast(D4).alias("composite_score"),
        F.timestamp_micros(F.expr("price_ts div 1000000000 * 1000000")).alias("price_as_of"),
        F.col("bounds.mc_log_min").alias("bound_min_ln_mcap"), F.col("bounds.mc_log_max").alias("bound_max_ln_mcap"),
        F.col("bounds.vol_log_min").alias("bound_min_ln_vol"), F.col("bounds.vol_log_max").alias("bound_max_ln_vol"),
        F.col("bounds.tx_log_min").alias("bound_min_ln_tx"), F.col("bounds.tx_log_max").alias("bound_max_ln_tx"),
    ).orderBy("rank")


# Reference SQL (DuckDB) for the default arguments: 720 hours before
# 2026-01-01, top 50.
TOP_FUNGIBLE_TOKENS_ERC_SQL = """
WITH ev AS (
  SELECT * FROM erc_token_transfer
  WHERE contract_type = 'ERC_20' AND transfer_type IN ('transfer', 'mint', 'burn')
    AND consensus_timestamp BETWEEN 1767225600000000000 - 720 * 3600000000000 AND 1767225600000000000),
per AS (
  SELECT token_id, count(DISTINCT consensus_timestamp) AS transaction_count,
         count(DISTINCT CASE WHEN receiver_evm_address <> '0x0000000000000000000000000000000000000000'
                             THEN receiver_evm_address END) AS unique_holders
  FROM ev GROUP BY 1),
s AS (
  SELECT *,
    CASE WHEN max(transaction_count) OVER () = min(transaction_count) OVER () THEN 0.0
         ELSE (transaction_count - min(transaction_count) OVER ())::DOUBLE
              / (max(transaction_count) OVER () - min(transaction_count) OVER ()) END AS nt,
    CASE WHEN max(unique_holders) OVER () = min(unique_holders) OVER () THEN 0.0
         ELSE (unique_holders - min(unique_holders) OVER ())::DOUBLE
              / (max(unique_holders) OVER () - min(unique_holders) OVER ()) END AS nh
  FROM per),
r AS (SELECT *, nt * 0.6 AS txc, nh * 0.4 AS hc, nt * 0.6 + nh * 0.4 AS score FROM s)
SELECT CAST(row_number() OVER (ORDER BY score DESC, transaction_count DESC, token_id) AS INTEGER) AS rank,
       token_id, transaction_count, unique_holders,
       round(nt, 4)::DECIMAL(10,4) AS normalized_transactions, round(nh, 4)::DECIMAL(10,4) AS normalized_holders,
       round(score, 4)::DECIMAL(10,4) AS composite_score, round(txc, 4)::DECIMAL(10,4) AS tx_contribution,
       round(hc, 4)::DECIMAL(10,4) AS holders_contribution
FROM r ORDER BY rank LIMIT 50
"""

TOP_MESSAGE_TOPICS_SQL = """
WITH m AS (
  SELECT topic_id, payer_account_id AS payer, charged_tx_fee AS fee
  FROM topic_message m LEFT JOIN (SELECT consensus_timestamp, charged_tx_fee FROM txn) USING (consensus_timestamp)
  WHERE consensus_timestamp BETWEEN 1767225600000000000 - 720 * 3600000000000 AND 1767225600000000000),
p AS (SELECT topic_id, payer, count(*) AS n FROM m GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY topic_id ORDER BY n DESC) <= 5),
f AS (SELECT topic_id, sum(n) AS n FROM p GROUP BY 1),
t AS (SELECT topic_id, count(*) AS c, count(DISTINCT payer) AS u, sum(fee) AS fee FROM m GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY c DESC, u DESC, topic_id) AS INTEGER) AS rank, topic_id,
       c AS message_count, u AS unique_payers, CAST(fee AS BIGINT) AS total_fee, f.n / c AS top5_payer_share
FROM t JOIN f USING (topic_id) ORDER BY rank LIMIT 50
"""
