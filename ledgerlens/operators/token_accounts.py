"""Token ownership rebuilt from events, for ledgers that store no ownership table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..constants import MINT_TYPE, SUCCESS, ZERO_EVM_ADDRESS
from ..functions.json import json_elements


def erc_token_accounts(erc_token_transfer: DataFrame) -> DataFrame:
    """Balance and first receipt of every EVM address for each token.

    Repeated event rows count once. Addresses are compared in lower case; NULL
    and the zero address are no accounts. A balance can be negative where
    earlier receipts are missing. An ERC-721 row moves one unit, since its
    amount is a serial number.
    """
    units = F.when(F.col("contract_type") == "ERC_721", F.lit(1)).otherwise(F.col("amount")).cast("decimal(38,0)")

    def side(address: str, change: Column, received_at: Column) -> Column:
        return F.struct(F.lower(address).alias("evm_address"), change.cast("decimal(38,0)").alias("change"),
                        received_at.cast("long").alias("received_at"))

    sides = erc_token_transfer.distinct().select("token_id", "contract_type", F.inline(F.array(
        side("receiver_evm_address", units, F.col("consensus_timestamp")),
        side("sender_evm_address", -units, F.lit(None)))))
    return (
        sides.filter(F.col("evm_address") != ZERO_EVM_ADDRESS)
        .groupBy("token_id", "contract_type", "evm_address")
        .agg(F.sum("change").cast("decimal(38,0)").alias("balance"), F.min("received_at").alias("created_timestamp"))
    )


def nft_ownership(txn: DataFrame) -> DataFrame:
    """Ownership intervals of every NFT from the moves of successful transactions.

    A move ends the interval before it, whether or not it names a receiver; only
    moves with a receiver begin one. Of several moves of an NFT in one
    transaction the last in the list counts. List elements without whole-number
    ids are skipped. ``created_timestamp`` is the NFT's earliest mint.
    """
    def whole_number(field: str) -> Column:
        text = F.col(f"move.{field}")
        return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long")).alias(field)

    listed = txn.filter(F.col("nft_transfer").isNotNull() & (F.col("result") == SUCCESS)).select(
        "consensus_timestamp", "type", F.posexplode(json_elements(F.col("nft_transfer"))).alias("place", "text"))
    moves = listed.withColumn(
        "move", F.from_json("text", "token_id string, serial_number string, receiver_account_id string")
    ).select("consensus_timestamp", "type", "place", whole_number("token_id"), whole_number("serial_number"),
             whole_number("receiver_account_id")).filter("token_id IS NOT NULL AND serial_number IS NOT NULL")
    # Partitioned by NFT once; the reduction and both windows use it.
    last = moves.repartition("token_id", "serial_number").groupBy(
        "token_id", "serial_number", F.col("consensus_timestamp").alias("start_ns")).agg(
        F.max_by("receiver_account_id", "place").alias("account_id"), F.max("type").alias("type"))
    nft = Window.partitionBy("token_id", "serial_number")
    return last.select(
        "token_id", "serial_number", "account_id",
        F.min(F.when(F.col("type") == MINT_TYPE, F.col("start_ns"))).over(nft).alias("created_timestamp"),
        "start_ns", F.lead("start_ns").over(nft.orderBy("start_ns")).alias("end_ns"),
    ).filter(F.col("account_id").isNotNull())


# Reference SQL (DuckDB).
ERC_TOKEN_ACCOUNTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM erc_token_transfer),
u AS (SELECT *, CASE WHEN contract_type = 'ERC_721' THEN 1 ELSE amount END AS units FROM e),
s AS (
  SELECT token_id, contract_type, lower(receiver_evm_address) AS evm_address, units, consensus_timestamp AS t FROM u
  UNION ALL
  SELECT token_id, contract_type, lower(sender_evm_address), -units, NULL FROM u)
SELECT token_id, contract_type, evm_address, sum(units) AS balance, min(t) AS created_timestamp
FROM s WHERE evm_address <> '0x0000000000000000000000000000000000000000' GROUP BY 1, 2, 3
"""

REBUILD_NFT_OWNERSHIP_SQL = """
WITH arr AS (
  SELECT consensus_timestamp AS t, type, json_extract(nft_transfer, '$[*]') AS els FROM txn
  WHERE result = 22 AND json_valid(nft_transfer) AND json_type(nft_transfer) = 'ARRAY'),
el AS (SELECT t, type, unnest(els) AS e, generate_subscripts(els, 1) AS place FROM arr),
mv AS (
  SELECT t, type, place, TRY_CAST(json_extract_string(e, '$.token_id') AS BIGINT) AS token_id,
         TRY_CAST(json_extract_string(e, '$.serial_number') AS BIGINT) AS serial_number,
         TRY_CAST(json_extract_string(e, '$.receiver_account_id') AS BIGINT) AS receiver FROM el),
one AS (
  SELECT * FROM mv WHERE token_id IS NOT NULL AND serial_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY token_id, serial_number, t ORDER BY place DESC) = 1),
i AS (
  SELECT token_id, serial_number, receiver AS account_id,
         min(t) FILTER (WHERE type = 37) OVER (PARTITION BY token_id, serial_number) AS created_timestamp,
         t AS start_ns, lead(t) OVER (PARTITION BY token_id, serial_number ORDER BY t) AS end_ns FROM one)
SELECT * FROM i WHERE account_id IS NOT NULL
"""
