"""NFT activity, ownership and holder metrics.

Ownership is ``nft`` (current owner, open interval) plus ``nft_history``
(past owners, ``[start_ns, end_ns)``), combined with ``unionByName`` and
never de-duplicated unless a metric counts distinct values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import DEFAULT_COLLECTION_ID, DEFAULT_END_NS, DEFAULT_NOW_NS, DEFAULT_START_NS, MAX_LONG
from ..functions.periods import (
    DAY_NS,
    FIXED_NS,
    MONTHS,
    add_periods_sql,
    add_periods_value,
    bucket_start,
    bucket_start_value,
    check_period,
)
from ..functions.series import close_open, finish, in_window, spine

NFT_TOKEN = "NON_FUNGIBLE_UNIQUE"
_OWN = ["token_id", "serial_number", "account_id", "created_timestamp", "deleted", "spender",
        "start_ns", "end_ns"]


def ownership(nft: DataFrame, nft_history: DataFrame) -> DataFrame:
    """All ownership intervals: current owners and past owners (union all)."""
    return nft.select(*_OWN).unionByName(nft_history.select(*_OWN))


def _distinct_per_bucket(rows: DataFrame, t: str, value, period: str, start, end) -> DataFrame:
    """Distinct non-null ``value`` per bucket of ``t`` inside ``[start, end]``."""
    agg = (
        rows.filter(in_window(t, start, end))
        .select(bucket_start(t, period).alias("start_ns"), value.alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("start_ns")
        .agg(F.count_distinct("v").alias("total"))
    )
    return finish(close_open(agg))


def _nft_associations(token_account: DataFrame, token: DataFrame) -> DataFrame:
    nft_tokens = token.filter(F.col("type") == NFT_TOKEN).select("token_id")
    return token_account.join(nft_tokens, "token_id", "left_semi")


def active_nft_accounts(
    nft: DataFrame, nft_history: DataFrame, token_account: DataFrame, token: DataFrame,
    period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct accounts that associated with an NFT collection, received an
    NFT (interval start) or sent one (history interval end)."""
    check_period(period)
    acts = (
        _nft_associations(token_account, token).select(
            F.col("account_id").alias("a"), F.col("created_timestamp").alias("t"))
        .unionByName(ownership(nft, nft_history).select(F.col("account_id").alias("a"),
                                                         F.col("start_ns").alias("t")))
        .unionByName(nft_history.select(F.col("account_id").alias("a"), F.col("end_ns").alias("t")))
    )
    return _distinct_per_bucket(acts, "t", F.col("a"), period, start, end)


def active_nft_builder_accounts(
    token: DataFrame, nft: DataFrame, nft_history: DataFrame,
    period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct accounts that created an NFT collection (its treasury) or own
    an NFT minted in the period."""
    check_period(period)
    acts = token.filter(F.col("type") == NFT_TOKEN).select(
        F.col("treasury_account_id").alias("a"), F.col("created_timestamp").alias("t")
    ).unionByName(ownership(nft, nft_history).select(
        F.col("account_id").alias("a"), F.col("created_timestamp").alias("t")))
    return _distinct_per_bucket(acts, "t", F.col("a"), period, start, end)


def accounts_associating_nfts(
    token_account: DataFrame, token: DataFrame, period: str = "day",
    start: int = 1_704_067_200_000_000_000, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct accounts associating with an NFT collection, for every
    period from the one holding ``start`` to the one holding ``end`` (0 when
    none)."""
    check_period(period)
    agg = (
        _nft_associations(token_account, token)
        .filter(in_window("created_timestamp", start, end))
        .groupBy(bucket_start("created_timestamp", period).alias("start_ns"))
        .agg(F.count_distinct("account_id").alias("total"))
    )
    filled = spine(token.sparkSession, start, end, period).join(agg, "start_ns", "left").withColumn(
        "total", F.coalesce("total", F.lit(0)))
    return finish(close_open(filled))


def accounts_creating_nft_collections(
    token: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """Distinct treasuries of NFT collections created per period."""
    check_period(period)
    return _distinct_per_bucket(token.filter(F.col("type") == NFT_TOKEN), "created_timestamp",
                                F.col("treasury_account_id"), period, start, end)


def accounts_minting_nfts(
    nft: DataFrame, nft_history: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct owners (then or since) of NFTs minted in the period."""
    check_period(period)
    return _distinct_per_bucket(ownership(nft, nft_history), "created_timestamp",
                                F.col("account_id"), period, start, end)


def accounts_receiving_nfts(
    nft: DataFrame, nft_history: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct accounts whose ownership interval starts in the period."""
    check_period(period)
    return _distinct_per_bucket(ownership(nft, nft_history), "start_ns", F.col("account_id"),
                                period, start, end)


def accounts_sending_nfts(
    nft_history: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """Distinct past owners whose interval ended (they sent) in the period."""
    check_period(period)
    return _distinct_per_bucket(nft_history, "end_ns", F.col("account_id"), period, start, end)


def nfts_minted(
    nft: DataFrame, nft_history: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct NFTs (token, serial) minted per period."""
    check_period(period)
    return _distinct_per_bucket(ownership(nft, nft_history), "created_timestamp",
                                F.struct("token_id", "serial_number"), period, start, end)


def nfts_transferred(
    nft_history: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """Transfers per period (history rows by end), leaving out each NFT's
    interval that began at its mint."""
    check_period(period)
    agg = (
        nft_history.filter(in_window("end_ns", start, end)
                           & (F.col("start_ns") != F.col("created_timestamp")))
        .groupBy(bucket_start("end_ns", period).alias("start_ns"))
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return finish(close_open(agg))


def _overlapping(nft: DataFrame, nft_history: DataFrame, start: int, end: int,
                 current_filter=None) -> DataFrame:
    cur = nft if current_filter is None else nft.filter(current_filter)
    intervals = cur.select(*_OWN[:-1], F.lit(MAX_LONG).alias("end_ns")).unionByName(
        nft_history.select(*_OWN))
    return intervals.filter((F.col("start_ns") <= F.lit(int(end))) & (F.col("end_ns") > F.lit(int(start))))


def nft_holders(
    nft: DataFrame, nft_history: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct accounts by the period in which one of their ownership
    intervals starts, over intervals overlapping the window (current owners
    hold until the greatest long)."""
    check_period(period)
    rows = _overlapping(nft, nft_history, start, end)
    return _distinct_per_bucket(rows, "start_ns", F.col("account_id"), period, None, None)


def total_nfts(
    nft: DataFrame, nft_history: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct NFTs by the period in which an overlapping ownership interval
    ends; current undeleted NFTs end at the greatest long (year 2262)."""
    check_period(period)
    rows = _overlapping(nft, nft_history, start, end, F.col("deleted") == F.lit(False))
    return _distinct_per_bucket(rows, "end_ns", F.struct("token_id", "serial_number"), period, None, None)


# ---- credits and sales ------------------------------------------------------

def credits_at(crypto_transfer: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Sum of positive legs (credits, repeated rows counted) per timestamp,
    only for the timestamps in ``timestamps`` (column ``t``). The semi-join
    runs before the aggregation, so only the needed transfers are shuffled."""
    ts = timestamps.select(F.col("t").alias("consensus_timestamp")).distinct()
    return (
        crypto_transfer.filter(F.col("amount") > 0)
        .join(ts, "consensus_timestamp", "left_semi")
        .groupBy(F.col("consensus_timestamp").alias("t"))
        .agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("credits"))
    )


def nft_sales_volume(
    nft_history: DataFrame, crypto_transfer: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Credits at the end of every past ownership interval in the window,
    once per NFT moved (fees included)."""
    check_period(period)
    ends = nft_history.filter(in_window("end_ns", start, end)).groupBy(F.col("end_ns").alias("t")).agg(
        F.count(F.lit(1)).alias("m"))
    agg = (
        ends.join(credits_at(crypto_transfer, ends), "t")
        .groupBy(bucket_start("t", period).alias("start_ns"))
        .agg(F.sum(F.col("m") * F.col("credits")).alias("total"))
    )
    return finish(close_open(agg))


def _latest_transfer_credits(history: DataFrame, crypto_transfer: DataFrame) -> DataFrame:
    latest = history.groupBy("token_id", "serial_number").agg(F.max("end_ns").alias("t"))
    per_t = latest.groupBy("t").agg(F.count(F.lit(1)).alias("m"))
    return per_t.join(credits_at(crypto_transfer, per_t), "t")


def nft_market_cap(
    nft_history: DataFrame, crypto_transfer: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Credits of each NFT's latest transfer in the window, summed by the
    period of that transfer (not cumulative)."""
    check_period(period)
    j = _latest_transfer_credits(nft_history.filter(in_window("end_ns", start, end)), crypto_transfer)
    agg = j.groupBy(bucket_start("t", period).alias("start_ns")).agg(
        F.sum(F.col("m") * F.col("credits")).alias("total"))
    return finish(close_open(agg))


def current_nft_market_cap(
    nft_history: DataFrame, crypto_transfer: DataFrame, now: int = DEFAULT_NOW_NS
) -> DataFrame:
    """Credits of each NFT's latest approved (spender set) transfer, summed
    over all NFTs: one all-time row, NULL total when there is none."""
    j = _latest_transfer_credits(nft_history.filter(F.col("spender").isNotNull()), crypto_transfer)
    return j.agg(F.sum(F.col("m") * F.col("credits")).cast("long").alias("total")).select(
        F.lit(0).cast("long").alias("start_ns"), F.lit(int(now)).cast("long").alias("end_ns"), "total")


def current_total_nfts(nft: DataFrame, now: int = DEFAULT_NOW_NS) -> DataFrame:
    """NFTs that exist now: distinct (token, serial) not deleted."""
    return nft.filter(F.col("deleted") == F.lit(False)).agg(
        F.count_distinct("token_id", "serial_number").cast("long").alias("total")
    ).select(F.lit(0).cast("long").alias("start_ns"), F.lit(int(now)).cast("long").alias("end_ns"), "total")


def current_nft_holders(nft: DataFrame, now: int = DEFAULT_NOW_NS) -> DataFrame:
    """Distinct accounts owning at least one existing NFT."""
    return nft.filter(F.col("deleted") == F.lit(False)).agg(
        F.count_distinct("account_id").cast("long").alias("total")
    ).select(F.lit(0).cast("long").alias("start_ns"), F.lit(int(now)).cast("long").alias("end_ns"), "total")


# ---- holders of one collection over anchored periods -------------------------

def _bucket_index_sql(t: str, anchor: int, period: str) -> str:
    """Index k of the anchored bucket holding ``t``: the greatest k with
    ``anchor + k periods <= t``."""
    if period in FIXED_NS:
        return f"(({t}) - {anchor}) div {FIXED_NS[period]}"
    m = MONTHS[period]
    day_t = f"date_from_unix_date(CAST(({t}) div 86400000000000 AS INT))"
    day_a = f"date_from_unix_date(CAST({anchor} div 86400000000000 AS INT))"
    k0 = f"((year({day_t}) - year({day_a})) * 12 + month({day_t}) - month({day_a})) div {m}"
    return (f"CASE WHEN {add_periods_sql(str(anchor), period, k0)} > ({t}) "
            f"THEN ({k0}) - 1 ELSE ({k0}) END")


def _bucket_index_value(t: int, anchor: int, period: str) -> int:
    """Python twin of :func:`_bucket_index_sql` for one scalar."""
    if period in FIXED_NS:
        return (t - anchor) // FIXED_NS[period]
    da, dt = (_dt.date(1970, 1, 1) + _dt.timedelta(days=x // DAY_NS) for x in (anchor, t))
    k = ((dt.year - da.year) * 12 + dt.month - da.month) // MONTHS[period]
    return k - 1 if add_periods_value(anchor, period, k) > t else k


def nft_holders_per_period(
    nft: DataFrame, nft_history: DataFrame, token_id: int = DEFAULT_COLLECTION_ID, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct holders of one collection per period, with periods anchored
    at the first acquisition (floored to microseconds) and zero-filled up to
    the last release (or ``end`` while anyone still holds).

    Each interval becomes a span of bucket indexes. Spans are first reduced
    to distinct ``(account, first, last)`` and merged per account, so a
    holder is counted once per bucket; a +1/-1 difference array summed over
    the gap-free bucket spine then gives the count. Work grows with the
    number of intervals, never with intervals x buckets."""
    check_period(period)
    spark = nft.sparkSession
    intervals = ownership(nft, nft_history).filter(
        (F.col("token_id") == F.lit(int(token_id)))
        & (F.col("start_ns") <= F.lit(int(end)))
        & (F.col("end_ns").isNull() | (F.col("end_ns") >= F.lit(int(start))))
    ).select("account_id", "start_ns", "end_ns")
    bounds = intervals.agg(
        F.min("start_ns").alias("a"), F.max("end_ns").alias("z"),
        F.count_if(F.col("end_ns").isNull()).alias("open"), F.count(F.lit(1)).alias("n"),
    ).first()
    schema = "name string, period string, start_ns long, end_ns long, total long"
    if not bounds or bounds["n"] == 0:
        return spark.createDataFrame([], schema)
    a = bounds["a"] - bounds["a"] % 1000
    z = int(end) if bounds["open"] else bounds["z"]
    last_k = _bucket_index_value(z, a, period)
    spans = (
        intervals.filter(F.col("account_id").isNotNull() & (F.col("start_ns") < F.lit(z)))
        .select(
            "account_id",
            F.expr(_bucket_index_sql("start_ns", a, period)).alias("lo"),
            F.when(F.col("end_ns").isNull(), F.lit(last_k))
            .otherwise(F.least(F.expr(_bucket_index_sql("end_ns - 1", a, period)), F.lit(last_k)))
            .alias("hi"),
        )
        .distinct()
    )
    # Merge overlapping spans of one account (bounded by distinct spans, at
    # most buckets^2 per account).
    w = Window.partitionBy("account_id").orderBy("lo", "hi")
    prev_hi = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    grouped = spans.withColumn("new", F.when(prev_hi.isNull() | (F.col("lo") > prev_hi), 1).otherwise(0)) \
        .withColumn("g", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = grouped.groupBy("account_id", "g").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    deltas = merged.select(F.explode(F.array(
        F.struct(F.col("lo").alias("k"), F.lit(1).alias("d")),
        F.struct((F.col("hi") + 1).alias("k"), F.lit(-1).alias("d")),
    )).alias("e")).select("e.*").groupBy("k").agg(F.sum("d").alias("d"))
    ks = spark.range(last_k + 1).withColumnRenamed("id", "k")
    counted = ks.join(deltas, "k", "left").withColumn(
        "total", F.sum(F.coalesce("d", F.lit(0))).over(
            Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = counted.withColumn("start_ns", F.expr(add_periods_sql(str(a), period, "k"))).withColumn(
        "end_ns", F.when(F.col("k") == F.lit(last_k), F.lit(z)).otherwise(
            F.expr(add_periods_sql(str(a), period, "k + 1"))))
    return starts.select(
        F.lit("nft_holders_per_period").alias("name"), F.lit(period).alias("period"),
        F.col("start_ns").cast("long"), F.col("end_ns").cast("long"), F.col("total").cast("long"),
    )


# ---- cohorts ------------------------------------------------------------------

_COHORTS_PER_PART = 1000


def active_nft_account_cohorts(
    nft: DataFrame, nft_history: DataFrame, token_account: DataFrame, token: DataFrame,
    period: str = "week", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Retention triangle. An account joins the cohort of every period in
    which it associates with an NFT collection, receives or sends an NFT;
    each (cohort, period) counts the members acting in that period strictly
    after the cohort's start.

    Each account becomes the list of its active periods, and accounts with the
    same list are counted together, so pairs of periods are formed once for
    each different list and without a join. The pairs of a long list are
    formed by several tasks, ``_COHORTS_PER_PART`` cohorts in each."""
    check_period(period)
    own = ownership(nft, nft_history).filter(in_window("end_ns", start, end) | in_window("start_ns", start, end))
    acts = (
        _nft_associations(token_account, token).filter(in_window("created_timestamp", start, end))
        .select(F.col("account_id").alias("a"), F.col("created_timestamp").alias("t"))
        .unionByName(own.select(F.col("account_id").alias("a"), F.col("start_ns").alias("t")))
        .unionByName(own.filter(F.col("end_ns").isNotNull()).select(
            F.col("account_id").alias("a"), F.col("end_ns").alias("t")))
        .filter(F.col("a").isNotNull())
    )
    per_bucket = acts.groupBy("a", bucket_start("t", period).alias("b")).agg(F.max("t").alias("last_t"))
    # An action at the very start of a period doesn't count for its own cohort.
    active = per_bucket.groupBy("a").agg(F.array_sort(F.collect_list(
        F.struct("b", (F.col("last_t") > F.col("b")).alias("later")))).alias("active"))
    last_part = F.floor((F.size("active") - 1) / _COHORTS_PER_PART).cast("int")
    lists = active.select("active", F.explode(F.sequence(F.lit(0), last_part)).alias("part")).groupBy(
        "active", "part").agg(F.count("*").alias("accounts"))
    first = F.col("part") * _COHORTS_PER_PART
    joined = lists.select("accounts", "active", first.alias("first"), F.posexplode(
        F.slice("active", first + 1, F.lit(_COHORTS_PER_PART))).alias("place", "cohort"))
    pairs = joined.select("accounts", F.col("cohort.b").alias("cohort"), F.explode(
        F.slice("active", F.col("first") + F.col("place") + 1, F.size("active"))).alias("then"))
    agg = pairs.filter(F.col("then.later") | (F.col("then.b") > F.col("cohort"))).groupBy(
        "cohort", F.col("then.b").alias("start_ns")).agg(F.sum("accounts").alias("total"))
    out = close_open(agg, ["cohort"])
    return out.select(
        F.lit(period).alias("period"), F.col("cohort").cast("long"), F.col("start_ns").cast("long"),
        F.col("end_ns").cast("long"), F.col("total").cast("long"),
    )


def cohort_window(now: int, weeks_back: int = 15) -> int:
    """Start of the Monday-based UTC week holding ``now`` minus ``weeks_back`` weeks."""
    return bucket_start_value(now, "week") - weeks_back * FIXED_NS["week"]


def with_display_dates(cohorts: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date`` (UTC dates of the ns bounds)."""
    def to_date(c):
        return F.when(F.col(c).isNotNull(), F.expr(
            f"date_from_unix_date(CAST(({c} - pmod({c}, 86400000000000)) div 86400000000000 AS INT))"))
    return cohorts.withColumn("start_date", to_date("start_ns")).withColumn("end_date", to_date("end_ns"))



# Reference SQL (DuckDB) for the default arguments (period day).
_OWNERSHIP_SQL = "(SELECT * FROM nft UNION ALL SELECT * FROM nft_history)"
_DISTINCT_SQL = """
SELECT start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, total FROM (
  SELECT t - t % 86400000000000 AS start_ns, count(DISTINCT v) AS total
  FROM ({rows}) WHERE v IS NOT NULL {window} GROUP BY 1)
"""
_IN_WINDOW = "AND t BETWEEN 0 AND 1767225600000000000"
_NFT_TOKENS = "(SELECT token_id FROM token WHERE type = 'NON_FUNGIBLE_UNIQUE')"

ACTIVE_NFT_ACCOUNTS_SQL = _DISTINCT_SQL.format(window=_IN_WINDOW, rows=f"""
  SELECT account_id AS v, created_timestamp AS t FROM token_account WHERE token_id IN {_NFT_TOKENS}
  UNION ALL SELECT account_id, start_ns FROM {_OWNERSHIP_SQL}
  UNION ALL SELECT account_id, end_ns FROM nft_history""")

ACTIVE_NFT_BUILDER_ACCOUNTS_SQL = _DISTINCT_SQL.format(window=_IN_WINDOW, rows=f"""
  SELECT treasury_account_id AS v, created_timestamp AS t FROM token WHERE type = 'NON_FUNGIBLE_UNIQUE'
  UNION ALL SELECT account_id, created_timestamp FROM {_OWNERSHIP_SQL}""")

ACCOUNTS_CREATING_NFT_COLLECTIONS_SQL = _DISTINCT_SQL.format(window=_IN_WINDOW, rows="""
  SELECT treasury_account_id AS v, created_timestamp AS t FROM token WHERE type = 'NON_FUNGIBLE_UNIQUE'""")

ACCOUNTS_MINTING_NFTS_SQL = _DISTINCT_SQL.format(window=_IN_WINDOW, rows=f"""
  SELECT account_id AS v, created_timestamp AS t FROM {_OWNERSHIP_SQL}""")

ACCOUNTS_RECEIVING_NFTS_SQL = _DISTINCT_SQL.format(window=_IN_WINDOW, rows=f"""
  SELECT account_id AS v, start_ns AS t FROM {_OWNERSHIP_SQL}""")

ACCOUNTS_SENDING_NFTS_SQL = _DISTINCT_SQL.format(window=_IN_WINDOW, rows="""
  SELECT account_id AS v, end_ns AS t FROM nft_history""")

NFTS_MINTED_SQL = _DISTINCT_SQL.format(window=_IN_WINDOW, rows=f"""
  SELECT (token_id, serial_number) AS v, created_timestamp AS t FROM {_OWNERSHIP_SQL}""")

NFTS_TRANSFERRED_SQL = """
SELECT start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, total FROM (
  SELECT end_ns - end_ns % 86400000000000 AS start_ns, count(*) AS total FROM nft_history
  WHERE end_ns BETWEEN 0 AND 1767225600000000000 AND start_ns <> created_timestamp GROUP BY 1)
"""

NFT_HOLDERS_SQL = _DISTINCT_SQL.format(window="", rows="""
  SELECT account_id AS v, start_ns AS t FROM (
    SELECT account_id, start_ns, 9223372036854775807 AS e FROM nft
    UNION ALL SELECT account_id, start_ns, end_ns FROM nft_history)
  WHERE start_ns <= 1767225600000000000 AND e > 0""")

TOTAL_NFTS_SQL = _DISTINCT_SQL.format(window="", rows="""
  SELECT (token_id, serial_number) AS v, e AS t FROM (
    SELECT token_id, serial_number, start_ns, 9223372036854775807 AS e FROM nft WHERE deleted = false
    UNION ALL SELECT token_id, serial_number, start_ns, end_ns FROM nft_history)
  WHERE start_ns <= 1767225600000000000 AND e > 0""")

CURRENT_TOTAL_NFTS_SQL = """
SELECT 0::BIGINT AS start_ns, 1767225600000000000::BIGINT AS end_ns,
       count(DISTINCT (token_id, serial_number)) AS total FROM nft WHERE deleted = false
"""

CURRENT_NFT_HOLDERS_SQL = """
SELECT 0::BIGINT AS start_ns, 1767225600000000000::BIGINT AS end_ns, count(DISTINCT account_id) AS total
FROM nft WHERE deleted = false
"""

_CREDITS_SQL = "(SELECT consensus_timestamp AS t, sum(amount) AS credits FROM crypto_transfer WHERE amount > 0 GROUP BY 1)"

NFT_SALES_VOLUME_SQL = f"""
SELECT start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, total FROM (
  SELECT h.end_ns - h.end_ns % 86400000000000 AS start_ns, CAST(sum(c.credits) AS BIGINT) AS total
  FROM nft_history h JOIN {_CREDITS_SQL} c ON c.t = h.end_ns
  WHERE h.end_ns BETWEEN 0 AND 1767225600000000000 GROUP BY 1)
"""

NFT_MARKET_CAP_SQL = f"""
WITH latest AS (
  SELECT token_id, serial_number, max(end_ns) AS t FROM nft_history
  WHERE end_ns BETWEEN 0 AND 1767225600000000000 GROUP BY 1, 2)
SELECT start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, total FROM (
  SELECT l.t - l.t % 86400000000000 AS start_ns, CAST(sum(c.credits) AS BIGINT) AS total
  FROM latest l JOIN {_CREDITS_SQL} c USING (t) GROUP BY 1)
"""

CURRENT_NFT_MARKET_CAP_SQL = f"""
WITH latest AS (
  SELECT token_id, serial_number, max(end_ns) AS t FROM nft_history WHERE spender IS NOT NULL GROUP BY 1, 2)
SELECT 0::BIGINT AS start_ns, 1767225600000000000::BIGINT AS end_ns, CAST(sum(c.credits) AS BIGINT) AS total
FROM latest l JOIN {_CREDITS_SQL} c USING (t)
"""

ACCOUNTS_ASSOCIATING_NFTS_SQL = """
WITH days AS (
  SELECT 1704067200000000000 + i * 86400000000000 AS start_ns
  FROM range(0, (1767225600000000000 - 1704067200000000000) // 86400000000000 + 1) r(i)),
a AS (
  SELECT created_timestamp - created_timestamp % 86400000000000 AS start_ns, count(DISTINCT account_id) AS n
  FROM token_account
  WHERE token_id IN (SELECT token_id FROM token WHERE type = 'NON_FUNGIBLE_UNIQUE')
    AND created_timestamp BETWEEN 1704067200000000000 AND 1767225600000000000
  GROUP BY 1)
SELECT d.start_ns, lead(d.start_ns) OVER (ORDER BY d.start_ns) AS end_ns, coalesce(a.n, 0) AS total
FROM days d LEFT JOIN a USING (start_ns)
"""

# Brute force over every anchored day: the intervals overlapping each bucket.
NFT_HOLDERS_PER_PERIOD_SQL = """
WITH iv AS (
  SELECT account_id, start_ns, end_ns FROM nft WHERE token_id = 1310003
  UNION ALL SELECT account_id, start_ns, end_ns FROM nft_history WHERE token_id = 1310003),
w AS (SELECT * FROM iv WHERE start_ns <= 1767225600000000000 AND (end_ns IS NULL OR end_ns >= 0)),
b AS (SELECT min(start_ns) - min(start_ns) % 1000 AS a,
             CASE WHEN count(*) > count(end_ns) THEN 1767225600000000000 ELSE max(end_ns) END AS z FROM w),
k AS (SELECT a + i * 86400000000000 AS s, least(a + (i + 1) * 86400000000000, z) AS e
      FROM b, range(0, (SELECT (z - a) // 86400000000000 + 1 FROM b)) r(i))
SELECT 'nft_holders_per_period' AS name, 'day' AS period, k.s AS start_ns, k.e AS end_ns,
       count(DISTINCT w.account_id) AS total
FROM k LEFT JOIN w ON w.start_ns < k.e AND (w.end_ns IS NULL OR w.end_ns > k.s)
GROUP BY 1, 2, 3, 4
"""

_COHORTS_SQL = """
WITH own AS (
  SELECT account_id, start_ns, end_ns FROM nft UNION ALL SELECT account_id, start_ns, end_ns FROM nft_history),
iv AS (SELECT * FROM own WHERE end_ns BETWEEN {lo} AND {hi} OR start_ns BETWEEN {lo} AND {hi}),
acts AS (
  SELECT account_id AS a, created_timestamp AS t FROM token_account
  WHERE token_id IN (SELECT token_id FROM token WHERE type = 'NON_FUNGIBLE_UNIQUE')
    AND created_timestamp BETWEEN {lo} AND {hi}
  UNION ALL SELECT account_id, start_ns FROM iv
  UNION ALL SELECT account_id, end_ns FROM iv WHERE end_ns IS NOT NULL),
pb AS (
  SELECT a, t - (t - 345600000000000) % 604800000000000 AS b, max(t) AS last_t
  FROM acts WHERE a IS NOT NULL GROUP BY 1, 2),
agg AS (
  SELECT c.b AS cohort, p.b AS start_ns, count(DISTINCT p.a) AS total
  FROM pb c JOIN pb p ON p.a = c.a AND p.b >= c.b AND p.last_t > c.b
  GROUP BY 1, 2)
SELECT 'week' AS period, cohort, start_ns, lead(start_ns) OVER (PARTITION BY cohort ORDER BY start_ns) AS end_ns,
       total {dates}
FROM agg
"""
ACTIVE_NFT_ACCOUNT_COHORTS_SQL = _COHORTS_SQL.format(lo=0, hi=1767225600000000000, dates="")
# The weekly snapshot starts 15 weeks before the week holding 2026-01-01 (a
# Thursday; its week starts on Monday 2025-12-29).
REFRESH_NFT_ACCOUNT_COHORTS_WEEKLY_SQL = _COHORTS_SQL.format(
    lo=1766966400000000000 - 15 * 604800000000000, hi=1767225600000000000,
    dates=", CAST(make_timestamp(start_ns // 1000) AS DATE) AS start_date, "
          "CAST(make_timestamp(end_ns // 1000) AS DATE) AS end_date")
