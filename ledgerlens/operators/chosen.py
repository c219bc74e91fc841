"""Series for chosen entities: accounts, tokens, contracts and collections.

``ids`` is a Python list (compiled into an ``IN`` set that Parquet can
push down) or a one-column DataFrame ``id`` for long lists, which is
semi-joined so no list passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import DEFAULT_END_NS, DEFAULT_ENTITY_IDS, DEFAULT_START_NS
from ..functions.periods import bucket_start, check_period
from ..functions.series import close_open, in_window
from ..sources.nft_legs import nft_transfer_legs

Ids = Sequence[int] | DataFrame


def _chosen(df: DataFrame, c: str, ids: Ids) -> DataFrame:
    if isinstance(ids, DataFrame):
        return df.join(ids.select(F.col(ids.columns[0]).alias(c)).distinct(), c, "left_semi")
    return df.filter(F.col(c).isin(*sorted({int(i) for i in ids})))


def _ids_series(agg: DataFrame, name: str, period: str) -> DataFrame:
    out = close_open(agg)
    return out.select(
        F.lit(name).alias("name"), F.lit(period).alias("period"),
        F.col("start_ns").cast("long"), F.col("end_ns").cast("long"), F.col("total").cast("long"),
    )


def _count(df: DataFrame, t: str, period: str, agg=None) -> DataFrame:
    return df.groupBy(bucket_start(t, period).alias("start_ns")).agg(
        (agg if agg is not None else F.count(F.lit(1))).alias("total")
    )


def transactions_by_type(
    txn: DataFrame, ids: Ids = DEFAULT_ENTITY_IDS, start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """Transactions paid by the ids, per transaction type, any result."""
    t = _chosen(txn.filter(in_window("consensus_timestamp", start, end)), "payer_account_id", ids)
    return t.groupBy(F.col("type").cast("int").alias("type")).agg(F.count(F.lit(1)).alias("total"))


def transactions_per_period(
    txn: DataFrame, ids: Ids = DEFAULT_ENTITY_IDS, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Transactions paid by the ids per period."""
    check_period(period)
    t = _chosen(txn.filter(in_window("consensus_timestamp", start, end)), "payer_account_id", ids)
    return _ids_series(_count(t, "consensus_timestamp", period), "transactions_per_period", period)


def transaction_fees_per_period(
    txn: DataFrame, ids: Ids = DEFAULT_ENTITY_IDS, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Fees paid by the ids per period (NULL when every fee is NULL)."""
    check_period(period)
    t = _chosen(txn.filter(in_window("consensus_timestamp", start, end)), "payer_account_id", ids)
    agg = _count(t, "consensus_timestamp", period, F.sum("charged_tx_fee"))
    return _ids_series(agg, "transaction_fees_per_period", period)


def associated_timestamps(
    txn: DataFrame, contract_result: DataFrame, token_transfer: DataFrame, nft_history: DataFrame,
    ids: Ids, start: int, end: int,
) -> DataFrame:
    """Distinct timestamps at which an id is the payer, the executed
    contract, a moved fungible token, or the collection of an NFT whose
    ownership interval ended then."""
    def win(df, c="consensus_timestamp"):
        return df.filter(in_window(c, start, end))

    parts = [
        _chosen(win(txn), "payer_account_id", ids).select(F.col("consensus_timestamp").alias("t")),
        _chosen(win(contract_result), "contract_id", ids).select(F.col("consensus_timestamp").alias("t")),
        _chosen(win(token_transfer), "token_id", ids).select(F.col("consensus_timestamp").alias("t")),
        _chosen(win(nft_history, "end_ns"), "token_id", ids).select(F.col("end_ns").alias("t")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.distinct()


def associated_transactions_per_period(
    txn: DataFrame, contract_result: DataFrame, token_transfer: DataFrame, nft_history: DataFrame,
    ids: Ids = DEFAULT_ENTITY_IDS, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct transactions per period in which any id takes part."""
    check_period(period)
    ts = associated_timestamps(txn, contract_result, token_transfer, nft_history, ids, start, end)
    return _ids_series(_count(ts, "t", period), "associated_transactions_per_period", period)


def associated_transaction_fees_per_period(
    txn: DataFrame, contract_result: DataFrame, token_transfer: DataFrame, nft_history: DataFrame,
    ids: Ids = DEFAULT_ENTITY_IDS, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Fees of the transactions in which any id takes part, each once."""
    check_period(period)
    ts = associated_timestamps(txn, contract_result, token_transfer, nft_history, ids, start, end)
    fees = txn.filter(in_window("consensus_timestamp", start, end)).join(
        ts.withColumnRenamed("t", "consensus_timestamp"), "consensus_timestamp", "left_semi"
    )
    agg = _count(fees, "consensus_timestamp", period, F.sum("charged_tx_fee"))
    return _ids_series(agg, "associated_transaction_fees_per_period", period)


def fungible_token_transfers_per_period(
    token_transfer: DataFrame, ids: Ids = DEFAULT_ENTITY_IDS, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Fungible transfer legs (not transactions) of the tokens per period."""
    check_period(period)
    legs = _chosen(token_transfer.filter(in_window("consensus_timestamp", start, end)), "token_id", ids)
    return _ids_series(_count(legs, "consensus_timestamp", period),
                       "fungible_token_transfers_per_period", period)


def non_fungible_token_transfers_per_period(
    txn: DataFrame, ids: Ids = DEFAULT_ENTITY_IDS, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """NFT moves (mints included) of the collections per period."""
    check_period(period)
    legs = nft_transfer_legs(txn.filter(in_window("consensus_timestamp", start, end)))
    return _ids_series(_count(_chosen(legs, "token_id", ids), "consensus_timestamp", period),
                       "non_fungible_token_transfers_per_period", period)


def smart_contract_calls_per_period(
    contract_result: DataFrame, ids: Ids = DEFAULT_ENTITY_IDS, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Executions of the contracts per period, any result."""
    check_period(period)
    rows = _chosen(contract_result.filter(in_window("consensus_timestamp", start, end)), "contract_id", ids)
    return _ids_series(_count(rows, "consensus_timestamp", period), "smart_contract_calls_per_period", period)


def hcs_messages_per_period(
    topic_message: DataFrame, ids: Ids = DEFAULT_ENTITY_IDS, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Messages submitted to the topics per period. ``topic_message`` has
    ``consensus_timestamp, topic_id``."""
    check_period(period)
    rows = _chosen(topic_message.filter(in_window("consensus_timestamp", start, end)), "topic_id", ids)
    return _ids_series(_count(rows, "consensus_timestamp", period), "hcs_messages_per_period", period)


def active_accounts_per_period(
    token_transfer: DataFrame, contract_result: DataFrame, ids: Ids = DEFAULT_ENTITY_IDS,
    period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct accounts per period among the token-transfer parties of the
    tokens and the callers of the contracts."""
    check_period(period)
    a = _chosen(token_transfer.filter(in_window("consensus_timestamp", start, end)), "token_id", ids)
    b = _chosen(contract_result.filter(in_window("consensus_timestamp", start, end)), "contract_id", ids)
    parties = a.select("consensus_timestamp", F.col("account_id").alias("account")).unionByName(
        b.select("consensus_timestamp", F.col("payer_account_id").alias("account"))
    )
    agg = _count(parties, "consensus_timestamp", period, F.count_distinct("account"))
    return _ids_series(agg, "active_accounts_per_period", period)


# Reference SQL (DuckDB) for the default arguments: the four default ids,
# period day.
_IDS = "(1000017, 1100007, 1300004, 1310003)"
_WIN = "BETWEEN 0 AND 1767225600000000000"
_IDS_SERIES_SQL = """
SELECT '{name}' AS name, 'day' AS period, start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns,
       CAST(total AS BIGINT) AS total
FROM (SELECT t - t % 86400000000000 AS start_ns, {agg} AS total FROM ({rows}) GROUP BY 1)
"""

TRANSACTIONS_BY_TYPE_SQL = f"""
SELECT type, count(*) AS total FROM txn
WHERE payer_account_id IN {_IDS} AND consensus_timestamp {_WIN} GROUP BY 1
"""

TRANSACTIONS_PER_PERIOD_SQL = _IDS_SERIES_SQL.format(
    name="transactions_per_period", agg="count(*)",
    rows=f"SELECT consensus_timestamp AS t FROM txn WHERE payer_account_id IN {_IDS} AND consensus_timestamp {_WIN}")

TRANSACTION_FEES_PER_PERIOD_SQL = _IDS_SERIES_SQL.format(
    name="transaction_fees_per_period", agg="sum(fee)",
    rows=f"SELECT consensus_timestamp AS t, charged_tx_fee AS fee FROM txn "
         f"WHERE payer_account_id IN {_IDS} AND consensus_timestamp {_WIN}")

_ASSOCIATED_SQL = f"""
SELECT consensus_timestamp AS t FROM txn WHERE payer_account_id IN {_IDS} AND consensus_timestamp {_WIN}
UNION SELECT consensus_timestamp FROM contract_result WHERE contract_id IN {_IDS} AND consensus_timestamp {_WIN}
UNION SELECT consensus_timestamp FROM token_transfer WHERE token_id IN {_IDS} AND consensus_timestamp {_WIN}
UNION SELECT end_ns FROM nft_history WHERE token_id IN {_IDS} AND end_ns {_WIN}
"""

ASSOCIATED_TRANSACTIONS_PER_PERIOD_SQL = _IDS_SERIES_SQL.format(
    name="associated_transactions_per_period", agg="count(*)", rows=_ASSOCIATED_SQL)

ASSOCIATED_TRANSACTION_FEES_PER_PERIOD_SQL = _IDS_SERIES_SQL.format(
    name="associated_transaction_fees_per_period", agg="sum(fee)",
    rows=f"SELECT consensus_timestamp AS t, charged_tx_fee AS fee FROM txn "
         f"WHERE consensus_timestamp IN ({_ASSOCIATED_SQL}) AND consensus_timestamp {_WIN}")

FUNGIBLE_TOKEN_TRANSFERS_PER_PERIOD_SQL = _IDS_SERIES_SQL.format(
    name="fungible_token_transfers_per_period", agg="count(*)",
    rows=f"SELECT consensus_timestamp AS t FROM token_transfer WHERE token_id IN {_IDS} AND consensus_timestamp {_WIN}")

NON_FUNGIBLE_TOKEN_TRANSFERS_PER_PERIOD_SQL = _IDS_SERIES_SQL.format(
    name="non_fungible_token_transfers_per_period", agg="count(*)",
    rows=f"""SELECT consensus_timestamp AS t FROM (
      SELECT consensus_timestamp, unnest(from_json(nft_transfer, '[{{"token_id": "BIGINT"}}]')) AS m
      FROM txn WHERE nft_transfer IS NOT NULL AND consensus_timestamp {_WIN}
        AND json_valid(nft_transfer) AND json_type(nft_transfer) = 'ARRAY')
    WHERE m.token_id IN {_IDS}""")

SMART_CONTRACT_CALLS_PER_PERIOD_SQL = _IDS_SERIES_SQL.format(
    name="smart_contract_calls_per_period", agg="count(*)",
    rows=f"SELECT consensus_timestamp AS t FROM contract_result WHERE contract_id IN {_IDS} AND consensus_timestamp {_WIN}")

ACTIVE_ACCOUNTS_PER_PERIOD_SQL = _IDS_SERIES_SQL.format(
    name="active_accounts_per_period", agg="count(DISTINCT a)",
    rows=f"""SELECT consensus_timestamp AS t, account_id AS a FROM token_transfer
      WHERE token_id IN {_IDS} AND consensus_timestamp {_WIN}
      UNION ALL SELECT consensus_timestamp, payer_account_id FROM contract_result
      WHERE contract_id IN {_IDS} AND consensus_timestamp {_WIN}""")
