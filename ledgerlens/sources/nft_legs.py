"""NFT moves carried as a JSON list on each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import json_elements

NFT_MOVE = (
    "struct<token_id:bigint,serial_number:bigint,sender_account_id:bigint,"
    "receiver_account_id:bigint,is_approval:boolean>"
)


def nft_transfer_legs(txn: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``txn.nft_transfer``: ``consensus_timestamp,
    token_id, serial_number, total_nfts`` (the list's length), plus any
    ``keep`` columns of the transaction. Text that is not a JSON array yields
    nothing; an element that is no such object yields a row without ids, and
    the others stay. Elements are not de-duplicated."""
    parsed = txn.filter(F.col("nft_transfer").isNotNull()).select(
        "consensus_timestamp", *keep, json_elements(F.col("nft_transfer")).alias("moves"))
    return parsed.select(
        "consensus_timestamp", *keep,
        F.size("moves").alias("total_nfts"),
        F.explode("moves").alias("move"),
    ).select("consensus_timestamp", *keep, "total_nfts", F.from_json("move", NFT_MOVE).alias("m")
    ).select(
        "consensus_timestamp",
        F.col("m.token_id").alias("token_id"),
        F.col("m.serial_number").alias("serial_number"),
        F.col("total_nfts").cast("int").alias("total_nfts"),
        *keep,
    )


# Reference SQL (DuckDB).
NFT_TRANSFER_LEGS_SQL = """
SELECT t.consensus_timestamp, m.token_id, m.serial_number, CAST(len(t.arr) AS INTEGER) AS total_nfts
FROM (SELECT consensus_timestamp,
             from_json(nft_transfer, '[{"token_id": "BIGINT", "serial_number": "BIGINT"}]') AS arr
      FROM txn WHERE nft_transfer IS NOT NULL AND json_valid(nft_transfer)
        AND json_type(nft_transfer) = 'ARRAY') t,
     unnest(t.arr) AS u(m)
"""
