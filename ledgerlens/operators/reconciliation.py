"""Cross-check of the ledger tables: transactions whose parts don't fit them.

Each part table is reduced to one row per timestamp before it meets the
transactions. Its rows are dealt out by timestamp once; equal rows, and then all
rows of a transaction, are found where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import SUCCESS

# Transactions that have a contract execution whatever their result, and those
# that leave a message if they succeed.
EXECUTION_TYPES = (7, 8, 9, 50)
MESSAGE_TYPE = 27
_PARTS = ("crypto_transfer", "token_transfer", "contract_result", "erc_token_transfer", "topic_message")


def _summed_up(rows: DataFrame, source: str) -> DataFrame:
    def either(name: str, column: str) -> list:
        there = F.col(column) if column in rows.columns else F.lit(None)
        return [F.min(there.cast("long")).alias(f"least_{name}"), F.max(there.cast("long")).alias(f"greatest_{name}")]

    amount = F.col("amount") if source == "crypto_transfer" else F.lit(0)
    return (rows.repartition("consensus_timestamp").groupBy(*rows.columns).agg(F.count("*").alias("n"))
            .groupBy("consensus_timestamp").agg(
                F.sum("n").alias("row_count"), (F.max("n") > 1).alias("repeated"),
                F.sum(amount.cast("decimal(38,0)")).alias("balance"),
                *either("payer", "payer_account_id"), *either("result", "transaction_result"))
            .select(F.lit(source).alias("source"), "*"))


def ledger_reconciliation(txn: DataFrame, **parts: DataFrame) -> DataFrame:
    """``consensus_timestamp, source, finding, row_count`` for each thing that is
    wrong with a transaction; ``parts`` are the other tables by name."""
    found = None
    for source in _PARTS:
        one = _summed_up(parts[source], source)
        found = one if found is None else found.unionByName(one)
    whole = txn.select("consensus_timestamp", F.col("payer_account_id").alias("payer"), "type", "result",
                       F.lit(True).alias("known"))

    def differs(name: str):
        return (F.col(f"least_{name}") != F.col(name)) | (F.col(f"greatest_{name}") != F.col(name))

    findings = F.array_compact(F.array(
        F.when(F.col("known").isNull(), F.lit("missing_transaction")),
        F.when(differs("payer"), F.lit("payer_mismatch")),
        F.when(differs("result"), F.lit("result_mismatch")),
        F.when(F.col("balance") != 0, F.lit("unbalanced")),
        F.when(F.col("repeated"), F.lit("repeated_rows"))))
    wrong = found.join(whole, "consensus_timestamp", "left").select(
        "consensus_timestamp", "source", F.explode(findings).alias("finding"), "row_count")
    # What a transaction should have left, against what is there.
    expected = txn.select("consensus_timestamp", F.when(F.col("type").isin(*EXECUTION_TYPES), F.lit("contract_result")).when(
        (F.col("type") == MESSAGE_TYPE) & (F.col("result") == SUCCESS), F.lit("topic_message")).alias("source")).filter(
        "source IS NOT NULL")
    there = parts["contract_result"].select("consensus_timestamp", F.lit("contract_result").alias("source")).unionByName(
        parts["topic_message"].select("consensus_timestamp", F.lit("topic_message").alias("source")))
    missing = expected.join(there, ["consensus_timestamp", "source"], "left_anti").select(
        "*", F.lit("missing_part").alias("finding"), F.lit(0).cast("long").alias("row_count"))
    return wrong.unionByName(missing)


_PART_SQL = """
SELECT p.t, p.source, f.finding, p.row_count FROM (
  SELECT t, '{name}' AS source, sum(n) AS row_count, max(n) > 1 AS repeated, sum({amount}) AS balance,
         min(payer) AS p1, max(payer) AS p2, min(res) AS r1, max(res) AS r2
  FROM (SELECT consensus_timestamp AS t, payer_account_id AS payer, {result} AS res, {raw} AS amount, r, count(*) AS n
        FROM (SELECT *, {name} AS r FROM {name}) GROUP BY ALL) GROUP BY t) p
LEFT JOIN txn x ON x.consensus_timestamp = p.t,
LATERAL (SELECT unnest(['missing_transaction', 'payer_mismatch', 'result_mismatch', 'unbalanced', 'repeated_rows']) AS finding,
                unnest([x.type IS NULL, p1 <> x.payer_account_id OR p2 <> x.payer_account_id, r1 <> x.result OR r2 <> x.result,
                        balance <> 0, repeated]) AS applies) f
WHERE f.applies"""
LEDGER_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    _PART_SQL.format(name=name, amount="amount" if name == "crypto_transfer" else "0",
                     raw="amount" if name == "crypto_transfer" else "0",
                     result="transaction_result" if name == "contract_result" else "NULL::INT") for name in _PARTS) + """
UNION ALL
SELECT consensus_timestamp, 'contract_result', 'missing_part', 0 FROM txn
WHERE type IN (7, 8, 9, 50) AND consensus_timestamp NOT IN (SELECT consensus_timestamp FROM contract_result)
UNION ALL
SELECT consensus_timestamp, 'topic_message', 'missing_part', 0 FROM txn
WHERE type = 27 AND result = 22 AND consensus_timestamp NOT IN (SELECT consensus_timestamp FROM topic_message)
"""
