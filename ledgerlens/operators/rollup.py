"""Hourly sums of the ledger by transaction type, and the series that follow.

Periods are unions of whole hours, so counts, fees, gas, running totals and
released supply of any period come from these few rows instead of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import DEFAULT_END_NS, DEFAULT_START_NS, SUCCESS
from ..functions.periods import bucket_start, check_period
from ..functions.series import close_open, finish, in_window
from .fees import GAS_BY_TYPE
from .supply import is_treasury
from .transactions import NEW_CATEGORY_SERIES, named_transaction_metrics

SUMS = ("transactions", "successful", "fee", "positive_fees", "executions", "gas_used", "treasury_flow")
COUNTS = ("transactions", "successful", "positive_fees", "executions")
ROLLUP_SCHEMA = "start_ns long, type int, " + ", ".join(f"{c} long" for c in SUMS)


def merged(rows: DataFrame) -> DataFrame:
    """One row per hour and type."""
    return rows.groupBy("start_ns", "type").agg(*[
        (F.coalesce(F.sum(c), F.lit(0)) if c in COUNTS else F.sum(c)).alias(c) for c in SUMS])


def hourly_rollup(txn: DataFrame, contract_result: DataFrame, crypto_transfer: DataFrame) -> DataFrame:
    """Sums per hour and transaction type (see ``SUMS``).

    Executions and treasury legs take the type of the transaction with their
    timestamp, or null. Legs are summed per transaction before they are joined,
    and only few transactions have any.
    """
    fee, hour = F.col("charged_tx_fee"), bucket_start("consensus_timestamp", "hour").alias("start_ns")
    own = txn.groupBy(hour, "type").agg(
        F.count("*").alias("transactions"), F.count_if(F.col("result") == SUCCESS).alias("successful"),
        F.sum(fee).alias("fee"), F.count_if(fee > 0).alias("positive_fees"))
    executions = contract_result.filter((F.col("transaction_result") == SUCCESS) & (F.col("gas_used") > 0)).groupBy(
        "consensus_timestamp").agg(F.count("*").alias("executions"), F.sum("gas_used").alias("gas_used"))
    flows = crypto_transfer.filter(is_treasury()).groupBy("consensus_timestamp").agg(F.sum("amount").alias("treasury_flow"))
    parts = executions.unionByName(flows, allowMissingColumns=True)
    typed = parts.join(txn.select("consensus_timestamp", "type"), "consensus_timestamp", "left").groupBy(hour, "type").agg(
        *[F.sum(c).alias(c) for c in ("executions", "gas_used", "treasury_flow")])
    return merged(own.unionByName(typed, allowMissingColumns=True))


def as_transactions(rollup: DataFrame) -> DataFrame:
    """The rollup in the form in which the transaction totals take it: at the
    start of each hour, ``transactions`` of a type at once."""
    return rollup.filter("transactions > 0").select(F.col("start_ns").alias("consensus_timestamp"), "type", "transactions")


def transaction_metrics(rollup: DataFrame, period: str = "day", start: int = DEFAULT_START_NS,
                        end: int = DEFAULT_END_NS) -> DataFrame:
    """:func:`.transactions.period_transaction_metrics` from the rollup;
    ``start`` is the start of an hour."""
    check_period(period)
    wide = (rollup.filter(in_window("start_ns", start, end) & (F.col("transactions") > 0))
            .groupBy(bucket_start("start_ns", period).alias("start_ns")).agg(
        F.sum("transactions").alias("new_transactions"), F.sum("fee").alias("network_fee"),
        F.sum(F.col("fee").cast("decimal(38,0)")).alias("pos_sum"), F.sum("positive_fees").alias("pos_n"),
        *[F.coalesce(F.sum(F.when(F.col("type").isin(*t), F.col("transactions"))), F.lit(0)).alias(n)
          for n, t in NEW_CATEGORY_SERIES.items()]))
    return named_transaction_metrics(wide, period, start, end)


def gas_metrics(rollup: DataFrame, period: str = "day", start: int = DEFAULT_START_NS,
                end: int = DEFAULT_END_NS) -> DataFrame:
    """:func:`.fees.gas_metrics` from the rollup; ``start`` is the start of an hour."""
    check_period(period)
    name = F.create_map(*[F.lit(x) for pair in GAS_BY_TYPE.items() for x in pair])
    rows = rollup.filter(in_window("start_ns", start, end) & (F.col("executions") > 0)).select(
        bucket_start("start_ns", period).alias("start_ns"), "executions", "gas_used",
        F.explode(F.array_compact(F.array(F.lit("avg_gas_used"), name[F.col("type")]))).alias("name"))
    sums = rows.groupBy("name", "start_ns").agg(
        F.sum(F.col("gas_used").cast("decimal(38,0)")).alias("s"), F.sum("executions").alias("n"))
    return finish(close_open(sums.select("name", "start_ns", F.expr("(2 * s + n) div (2 * n)").alias("total")), ["name"]),
                  named=True)


LEDGER_HOURLY_ROLLUP_SQL = """
WITH parts AS (
  SELECT consensus_timestamp AS t, type, 1 AS transactions, CAST(result = 22 AS INT) AS successful, charged_tx_fee AS fee,
         CAST(coalesce(charged_tx_fee > 0, false) AS INT) AS positive_fees, 0 AS executions, NULL AS gas_used,
         NULL AS treasury_flow
  FROM txn
  UNION ALL
  SELECT c.consensus_timestamp, t.type, 0, 0, NULL, 0, 1, c.gas_used, NULL
  FROM contract_result c LEFT JOIN txn t USING (consensus_timestamp)
  WHERE c.transaction_result = 22 AND c.gas_used > 0
  UNION ALL
  SELECT c.consensus_timestamp, t.type, 0, 0, NULL, 0, 0, NULL, c.amount
  FROM crypto_transfer c LEFT JOIN txn t USING (consensus_timestamp)
  WHERE c.entity_id IN (2, 42) OR c.entity_id BETWEEN 44 AND 71 OR c.entity_id BETWEEN 73 AND 87
     OR c.entity_id BETWEEN 99 AND 100 OR c.entity_id BETWEEN 200 AND 349 OR c.entity_id BETWEEN 400 AND 750)
SELECT t - t % 3600000000000 AS start_ns, type, CAST(sum(transactions) AS BIGINT), CAST(sum(successful) AS BIGINT),
       CAST(sum(fee) AS BIGINT), CAST(sum(positive_fees) AS BIGINT), CAST(sum(executions) AS BIGINT),
       CAST(sum(gas_used) AS BIGINT), CAST(sum(treasury_flow) AS BIGINT)
FROM parts WHERE t < 1767225600000000000 GROUP BY 1, 2
"""
