"""Trailing-window indicators, the growth dashboard and point-in-time counts.

Distinct counts over several windows come from one pass: facts are reduced
to one row per key (payer or contract) carrying a boolean per window
(``bool_or``), a map-side combine that collapses even the busiest payer,
and ``count_if`` over those flags gives every window's count. No
per-window rescans and no multi-distinct expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import CONTRACT_SNAPSHOT_TYPES, DEFAULT_NOW_NS, DEV_TYPES, SUCCESS

DAY = 86400 * 10**9
MINUTE = 60 * 10**9


def _windows(now: int, i: int) -> dict[str, tuple[int | None, int | None]]:
    # Current: t >= now - i with no upper bound; previous: now-2i <= t <= now-i.
    return {"cur": (now - i, None), "prev": (now - 2 * i, now - i)}


def _in(lo: int | None, hi: int | None) -> str:
    """SQL text of ``lo <= consensus_timestamp <= hi`` (None leaves a side open)."""
    parts = ["TRUE"]
    if lo is not None:
        parts.append(f"consensus_timestamp >= {int(lo)}")
    if hi is not None:
        parts.append(f"consensus_timestamp <= {int(hi)}")
    return " AND ".join(parts)


def _window_counts(txn: DataFrame, contract_result: DataFrame, spans: dict[str, tuple]) -> DataFrame:
    """One row with, for each span label L: payers_L, developers_L,
    contracts_L and revenue_L. Payers and contracts are unioned into one
    frame of (kind, key, flags), reduced per key, then counted - a single
    pass with no joins. Columns are built from SQL expressions, one per
    column, which keeps planning cheap for the dashboard's many windows."""
    lowest = min(lo for lo, _ in spans.values())
    t = txn.filter(F.col("consensus_timestamp") >= F.lit(int(lowest)))
    ok = f"result = {SUCCESS}"
    dev = f"{ok} AND type IN ({', '.join(str(x) for x in DEV_TYPES)})"
    payers = t.selectExpr(
        "'p' AS kind", "payer_account_id AS key",
        *[f"({ok}) AND ({_in(*s)}) AS a_{k}" for k, s in spans.items()],
        *[f"({dev}) AND ({_in(*s)}) AS d_{k}" for k, s in spans.items()],
        *[f"CASE WHEN {_in(*s)} THEN charged_tx_fee END AS r_{k}" for k, s in spans.items()],
    )
    c = contract_result.filter(
        (F.col("consensus_timestamp") >= F.lit(int(lowest)))
        & (F.col("transaction_result") == SUCCESS) & F.col("contract_id").isNotNull())
    contracts = c.selectExpr(
        "'c' AS kind", "contract_id AS key",
        *[f"{_in(*s)} AS a_{k}" for k, s in spans.items()],
        *[f"FALSE AS d_{k}" for k in spans],
        *[f"CAST(NULL AS BIGINT) AS r_{k}" for k in spans],
    )
    per_key = payers.unionByName(contracts).groupBy("kind", "key").agg(
        *[F.expr(f"bool_or(a_{k}) AS a_{k}") for k in spans],
        *[F.expr(f"bool_or(d_{k}) AS d_{k}") for k in spans],
        *[F.expr(f"sum(r_{k}) AS r_{k}") for k in spans],
    )
    return per_key.agg(
        *[F.expr(f"count_if(kind = 'p' AND a_{k}) AS payers_{k}") for k in spans],
        *[F.expr(f"count_if(kind = 'p' AND d_{k}) AS developers_{k}") for k in spans],
        *[F.expr(f"count_if(kind = 'c' AND a_{k}) AS contracts_{k}") for k in spans],
        *[F.expr(f"sum(r_{k}) AS revenue_{k}") for k in spans],
    )


def trailing_window_indicators(
    txn: DataFrame, contract_result: DataFrame, interval_ns: int = 7 * DAY, now: int = DEFAULT_NOW_NS
) -> DataFrame:
    """Current and previous values of active accounts, active developer
    accounts, active contracts and fee revenue over a trailing interval."""
    row = _window_counts(txn, contract_result, _windows(now, interval_ns))
    pairs = [
        ("active_accounts", "payers"), ("active_developer_accounts", "developers"),
        ("active_contracts", "contracts"), ("revenue", "revenue"),
    ]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("indicator"), F.col(f"{c}_cur").cast("long").alias("total"),
                 F.col(f"{c}_prev").cast("long").alias("previous_total"))
        for name, c in pairs
    ])).alias("r")
    return row.select(stacked).select("r.*")


DASHBOARD_DAYS = (7, 30, 90, 365)
_DASH_INDICATORS = (
    ("active_accounts", "payers"), ("active_developer_accounts", "developers"),
    ("active_contracts", "contracts"), ("revenue", "revenue"),
)


def _growth(cur: str, prev: str) -> str:
    # Percent growth to 2 places; NULL when the previous value is 0 or NULL.
    return f"round(try_divide(({cur} - {prev}) * 100.0D, nullif({prev}, 0)), 2)"


def growth_dashboard(txn: DataFrame, contract_result: DataFrame, now: int = DEFAULT_NOW_NS) -> DataFrame:
    """One row: each indicator at 7, 30, 90 and 365 days with its previous
    value and percent growth; retail accounts (active minus developers) as
    the 90-day level and four growth rates; and ``updated_at``."""
    spans = {}
    for d in DASHBOARD_DAYS:
        for k, s in _windows(now, d * DAY).items():
            spans[f"{k}{d}"] = s
    row = _window_counts(txn, contract_result, spans)
    cols = []
    for name, c in _DASH_INDICATORS:
        for d in DASHBOARD_DAYS:
            cur, prev = f"CAST({c}_cur{d} AS BIGINT)", f"CAST({c}_prev{d} AS BIGINT)"
            cols += [f"{cur} AS {name}_{d}d", f"{prev} AS {name}_{d}d_previous",
                     f"{_growth(cur, prev)} AS {name}_{d}d_growth"]
    retail = {d: (f"(payers_cur{d} - developers_cur{d})", f"(payers_prev{d} - developers_prev{d})")
              for d in DASHBOARD_DAYS}
    cols.append(f"CAST({retail[90][0]} AS BIGINT) AS active_retail_accounts_90d")
    cols += [f"{_growth(*retail[d])} AS active_retail_accounts_{d}d_growth" for d in DASHBOARD_DAYS]
    cols.append(f"timestamp_micros({int(now) // 1000}) AS updated_at")
    return row.selectExpr(*cols)


def transactions_last_24hrs(txn: DataFrame, now: int | None = None) -> DataFrame:
    """Transactions in the 24 hours ending one minute before ``now``, both
    bounds exclusive; ``now`` defaults to the newest transaction. Evaluating
    the frame fails when the newest transaction is older than that end."""
    return _last_24h(txn, now, None, inclusive=False)


def contract_transactions_last_24hrs(txn: DataFrame, now: int | None = None) -> DataFrame:
    """Contract transactions (types 7, 8, 9, 22) in the 24 hours ending one
    minute before ``now``, both bounds inclusive; freshness is judged on all
    transactions."""
    return _last_24h(txn, now, CONTRACT_SNAPSHOT_TYPES, inclusive=True)


def _last_24h(txn: DataFrame, now: int | None, types, inclusive: bool) -> DataFrame:
    t = F.col("consensus_timestamp")
    if now is None:
        # One scalar that fixes the bounds of the count.
        now = txn.agg(F.max(t)).first()[0]
        if now is None:
            raise ValueError("no transactions")
    e = int(now) - MINUTE
    lo = e - DAY
    # Only the last day is read: the data are fresh exactly if a row in this
    # range lies at or after ``e``.
    recent = txn.filter(t >= lo)
    in_range = (t <= e) if inclusive else ((t > lo) & (t < e))
    cond = in_range if types is None else in_range & F.col("type").isin(*types)
    counted = recent.agg(F.count_if(cond).alias("count"), F.max(t).alias("newest"))
    # The freshness check runs inside the job, so a stale run fails before
    # any output is committed.
    stale = F.col("newest").isNull() | (F.col("newest") < F.lit(e))
    return counted.select(
        F.when(stale, F.raise_error(F.lit("transactions are stale: ingestion lags more than a minute")))
        .otherwise(F.col("count")).cast("long").alias("count"),
        F.timestamp_micros(F.lit(int(now) // 1000)).alias("updated_at"),
    )


def total_accounts_snapshot(entity: DataFrame, now: int = DEFAULT_NOW_NS) -> DataFrame:
    """Number of entity rows of type ACCOUNT, whatever their creation time."""
    return entity.agg(F.count_if(F.col("type") == "ACCOUNT").cast("long").alias("count")).select(
        "count", F.timestamp_micros(F.lit(now // 1000)).alias("updated_at"))


# Reference SQL (DuckDB) for the default arguments (7 days before 2026-01-01).
TRAILING_WINDOW_INDICATORS_SQL = """
WITH b AS (SELECT 1767225600000000000 - 604800000000000 AS c, 1767225600000000000 - 2 * 604800000000000 AS p)
SELECT 'active_accounts' AS indicator,
  (SELECT count(DISTINCT payer_account_id) FROM txn, b WHERE result = 22 AND consensus_timestamp >= c) AS total,
  (SELECT count(DISTINCT payer_account_id) FROM txn, b
   WHERE result = 22 AND consensus_timestamp BETWEEN p AND c) AS previous_total
UNION ALL SELECT 'active_developer_accounts',
  (SELECT count(DISTINCT payer_account_id) FROM txn, b
   WHERE result = 22 AND type IN (8, 9, 24, 25, 29, 36, 37, 58) AND consensus_timestamp >= c),
  (SELECT count(DISTINCT payer_account_id) FROM txn, b
   WHERE result = 22 AND type IN (8, 9, 24, 25, 29, 36, 37, 58) AND consensus_timestamp BETWEEN p AND c)
UNION ALL SELECT 'active_contracts',
  (SELECT count(DISTINCT contract_id) FROM contract_result, b WHERE transaction_result = 22 AND consensus_timestamp >= c),
  (SELECT count(DISTINCT contract_id) FROM contract_result, b
   WHERE transaction_result = 22 AND consensus_timestamp BETWEEN p AND c)
UNION ALL SELECT 'revenue',
  (SELECT CAST(sum(charged_tx_fee) AS BIGINT) FROM txn, b WHERE consensus_timestamp >= c),
  (SELECT CAST(sum(charged_tx_fee) AS BIGINT) FROM txn, b WHERE consensus_timestamp BETWEEN p AND c)
"""

TRANSACTIONS_LAST_24HRS_SQL = """
WITH n AS (SELECT max(consensus_timestamp) AS now FROM txn)
SELECT count(*) AS count, make_timestamp((SELECT now FROM n) // 1000) AS updated_at FROM txn, n
WHERE consensus_timestamp > now - 60000000000 - 86400000000000 AND consensus_timestamp < now - 60000000000
"""

CONTRACT_TRANSACTIONS_LAST_24HRS_SQL = """
WITH n AS (SELECT max(consensus_timestamp) AS now FROM txn)
SELECT count(*) AS count, make_timestamp((SELECT now FROM n) // 1000) AS updated_at FROM txn, n
WHERE type IN (7, 8, 9, 22)
  AND consensus_timestamp BETWEEN now - 60000000000 - 86400000000000 AND now - 60000000000
"""

TOTAL_ACCOUNTS_SNAPSHOT_SQL = """
SELECT count(*) AS count, make_timestamp(1767225600000000) AS updated_at FROM entity WHERE type = 'ACCOUNT'
"""
