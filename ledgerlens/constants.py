"""Domain constants of the ledger: result codes, transaction-type families,
treasury accounts and unit scales."""

from __future__ import annotations

# Result code of a successful transaction.
SUCCESS = 22

# Transaction type of an NFT or token mint.
MINT_TYPE = 37

# Transaction types that count as developer activity.
DEV_TYPES = (8, 9, 24, 25, 29, 36, 37, 58)

# Service categories of transaction types.
CRYPTO_TYPES = (10, 11, 12, 13, 14, 15, 48, 49)
HCS_TYPES = (24, 25, 26, 27)
HFS_TYPES = (16, 17, 18, 19)
HSCS_TYPES = (7, 8, 9, 22, 50)
HTS_TYPES = (29, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 45, 46, 47, 53, 57, 58, 59, 60)
OTHER_TYPES = (20, 21, 23, 28, 42, 43, 44, 51, 52, 54, 55, 56, 65)
# The live message total counts these three types.
HCS_TOTAL_TYPES = (27, 28, 29)

CATEGORY_TYPES = {
    "crypto": CRYPTO_TYPES,
    "hcs": HCS_TYPES,
    "hfs": HFS_TYPES,
    "hscs": HSCS_TYPES,
    "hts": HTS_TYPES,
    "other": OTHER_TYPES,
}

# Contract transaction types of the 24-hour contract snapshot.
CONTRACT_SNAPSHOT_TYPES = (7, 8, 9, 22)

# Treasury accounts that release supply, as inclusive ranges.
TREASURY_RANGES = ((2, 2), (42, 42), (44, 71), (73, 87), (99, 100), (200, 349), (400, 750))

# Supply released before the ledger's first recorded transfer, in tinybar.
RELEASED_BEFORE_HISTORY = 351_871_530_222_399_283

# Fixed total supply and the range it is stored over.
TOTAL_SUPPLY_TINYBAR = 5_000_000_000_000_000_000
TOTAL_SUPPLY_START_NS = 1_567_296_000_000_000_000
TOTAL_SUPPLY_END_NS = 2_000_000_000_000_000_000

TINYBAR_PER_HBAR = 100_000_000
PRICE_SCALE = 100_000  # stored prices are USD x 10^5

# Key prefixes: ED25519 protobuf key, and the empty key list.
ED25519_KEY_PREFIX_HEX = "1220"
EMPTY_KEY_HEX = "3200"
ECDSA_PUBLIC_KEY_PREFIXES = ("02", "03")

ZERO_EVM_ADDRESS = "0x" + "0" * 40

NS_PER_SECOND = 1_000_000_000
MAX_LONG = 9_223_372_036_854_775_807

# Default bounds used by the jobs: the epoch and 2026-01-01 UTC.
DEFAULT_START_NS = 0
DEFAULT_END_NS = 1_767_225_600_000_000_000
DEFAULT_NOW_NS = DEFAULT_END_NS
# 2025-12-01 UTC, where a sales range begins by default.
DEFAULT_RANGE_START_NS = 1_764_547_200_000_000_000
# 2024-01-01 UTC, where resumed totals start by default.
LEDGER_ACTIVITY_START_NS = 1_704_067_200_000_000_000

# Entity ids used by the per-entity series when none are given.
DEFAULT_ENTITY_IDS = (1000017, 1100007, 1300004, 1310003)
DEFAULT_COLLECTION_IDS = (1310003, 1310001, 1310005)
DEFAULT_COLLECTION_ID = 1310003
# Payer whose hourly activity is split from everyone else's.
DEFAULT_SPLIT_PAYER = 1459478
