"""Declared schemas of the ledger tables, the feed archive and the metric store.

Columns marked not-nullable are keys or required facts; a read keeps the
declared types so a file of another shape fails fast instead of being
silently reinterpreted.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


L, I, S, B, BIN = LongType(), IntegerType(), StringType(), BooleanType(), BinaryType()

TXN = _s(
    ("consensus_timestamp", L, False),
    ("payer_account_id", L, False),
    ("type", I, False),
    ("result", I, False),
    ("charged_tx_fee", L, True),
    ("nft_transfer", S, True),
)
CRYPTO_TRANSFER = _s(
    ("consensus_timestamp", L, False),
    ("entity_id", L, False),
    ("amount", L, False),
    ("payer_account_id", L, False),
)
ENTITY = _s(
    ("id", L, False),
    ("shard", L, False),
    ("realm", L, False),
    ("num", L, False),
    ("type", S, False),
    ("created_timestamp", L, True),
    ("key", BIN, True),
    ("public_key", S, True),
    ("evm_address", BIN, True),
)
CONTRACT_RESULT = _s(
    ("consensus_timestamp", L, False),
    ("contract_id", L, True),
    ("payer_account_id", L, False),
    ("transaction_result", I, False),
    ("gas_used", L, True),
)
TOKEN = _s(
    ("token_id", L, False),
    ("type", S, False),
    ("name", S, False),
    ("symbol", S, False),
    ("decimals", I, True),
    ("total_supply", L, False),
    ("treasury_account_id", L, False),
    ("created_timestamp", L, False),
)
TOKEN_ACCOUNT = _s(
    ("token_id", L, False),
    ("account_id", L, False),
    ("created_timestamp", L, False),
    ("associated", B, False),
    ("balance", L, False),
)
TOKEN_TRANSFER = _s(
    ("consensus_timestamp", L, False),
    ("token_id", L, False),
    ("account_id", L, False),
    ("amount", L, False),
    ("payer_account_id", L, False),
    ("is_approval", B, False),
)
_OWNERSHIP = (
    ("token_id", L, False),
    ("serial_number", L, False),
    ("account_id", L, True),
    ("created_timestamp", L, False),
    ("deleted", B, False),
    ("spender", L, True),
    ("start_ns", L, False),
)
NFT = _s(*_OWNERSHIP, ("end_ns", L, True))
NFT_HISTORY = _s(*_OWNERSHIP, ("end_ns", L, False))
ERC_TOKEN_TRANSFER = _s(
    ("consensus_timestamp", L, False),
    ("token_id", L, False),
    ("contract_type", S, False),
    ("transfer_type", S, False),
    ("sender_evm_address", S, True),
    ("receiver_evm_address", S, True),
    ("amount", DecimalType(38, 0), False),
    ("payer_account_id", L, False),
)
FEED_DOCUMENT = _s(
    ("source", S, False),
    ("fetched_at", TimestampType(), False),
    ("body", S, False),
)
METRIC = _s(
    ("name", S, False),
    ("period", S, False),
    ("start_ns", L, False),
    ("end_ns", L, False),
    ("total", L, True),
)
TOPIC_MESSAGE = _s(
    ("consensus_timestamp", L, False),
    ("topic_id", L, False),
    ("payer_account_id", L, False),
)
CONTRACT_LOG = _s(
    ("consensus_timestamp", L, False),
    ("log_index", L, False),
    ("contract_id", L, False),
    ("payer_account_id", L, False),
    ("topic0", BinaryType(), True),
    ("topic1", BinaryType(), True),
    ("topic2", BinaryType(), True),
    ("topic3", BinaryType(), True),
    ("data", BinaryType(), True),
)
METRIC_DESCRIPTION = _s(
    ("name", S, False),
    ("description", S, True),
    ("methodology", S, True),
)

TABLES = {
    "txn": TXN,
    "crypto_transfer": CRYPTO_TRANSFER,
    "entity": ENTITY,
    "contract_result": CONTRACT_RESULT,
    "token": TOKEN,
    "token_account": TOKEN_ACCOUNT,
    "token_transfer": TOKEN_TRANSFER,
    "nft": NFT,
    "nft_history": NFT_HISTORY,
    "erc_token_transfer": ERC_TOKEN_TRANSFER,
    "feed_document": FEED_DOCUMENT,
    "metric": METRIC,
    "topic_message": TOPIC_MESSAGE,
    "contract_log": CONTRACT_LOG,
}
