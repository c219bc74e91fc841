"""Cumulative populations: running totals of first arrivals.

Every population is "arrivals before ``start``" plus a running sum of the
arrivals in the window, per bucket. Both parts come from one scan: rows
before ``start`` go to a sentinel bucket, the sentinel's count becomes the
baseline of the running sum, and the sentinel row is then dropped. Only
buckets with arrivals in the window are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import DEFAULT_END_NS, DEFAULT_START_NS
from ..functions.keys import has_real_evm_address, is_ecdsa, is_ed25519, is_real_address
from ..functions.periods import bucket_start, check_period
from ..functions.series import close_open, finish, running_total

# Bucket label of everything before the window; below any real bucket.
_BEFORE = -(2**62)


def based_running_total(
    arrivals: DataFrame, t: str, period: str, start: int, end: int, named: bool = False
) -> DataFrame:
    """``arrivals`` holds one row per arrival (with ``name`` if ``named``) and
    its time in column ``t``; rows after ``end`` must already be removed."""
    keys = ["name"] if named else []
    bucket = F.when(F.col(t) < F.lit(int(start)), F.lit(_BEFORE)).otherwise(bucket_start(t, period))
    counts = (
        arrivals.filter(F.col(t).isNotNull() & (F.col(t) <= F.lit(int(end))))
        .groupBy(*keys, bucket.alias("start_ns"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cum = running_total(counts, "n", "total", keys or None).filter(F.col("start_ns") != _BEFORE)
    return finish(close_open(cum, keys or None), named=named)


KEY_TYPE_TOTALS = (
    "total_accounts", "total_ecdsa_accounts", "total_ecdsa_accounts_real_evm", "total_ed25519_accounts",
)


def total_accounts_by_key_type(
    entity: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """Running totals of accounts, and of ECDSA, ECDSA with a real EVM
    address, and ED25519 accounts. An arrival is a ``num``'s earliest
    creation time, found separately before ``start`` and inside the window."""
    check_period(period)
    ecdsa = is_ecdsa()
    names = F.array_compact(F.array(
        F.lit("total_accounts"),
        F.when(ecdsa, F.lit("total_ecdsa_accounts")),
        F.when(ecdsa & has_real_evm_address(), F.lit("total_ecdsa_accounts_real_evm")),
        F.when(is_ed25519(), F.lit("total_ed25519_accounts")),
    ))
    rows = entity.filter(
        (F.col("type") == "ACCOUNT")
        & F.col("created_timestamp").isNotNull()
        & (F.col("created_timestamp") <= F.lit(int(end)))
    ).select("num", "created_timestamp", F.explode(names).alias("name"))
    arrivals = rows.groupBy(
        "name", "num", (F.col("created_timestamp") < F.lit(int(start))).alias("before")
    ).agg(F.min("created_timestamp").alias("t"))
    return based_running_total(arrivals, "t", period, start, end, named=True)


def total_smart_contracts(
    entity: DataFrame, period: str = "day", start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """Running total of contract entities by creation time, every row counted."""
    check_period(period)
    rows = entity.filter(F.col("type") == "CONTRACT").select(F.col("created_timestamp").alias("t"))
    return based_running_total(rows, "t", period, start, end)


def _first_receipts(events: DataFrame, address, end: int) -> DataFrame:
    return (
        events.filter(F.col("consensus_timestamp") <= F.lit(int(end)))
        .select(address.alias("address"), "consensus_timestamp")
        .filter(is_real_address(F.col("address")))
        .groupBy("address")
        .agg(F.min("consensus_timestamp").alias("t"))
    )


def total_erc20_accounts(
    erc_token_transfer: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Running total of EVM addresses by their first ERC-20 transfer or mint
    receipt; addresses compare as stored text."""
    check_period(period)
    events = erc_token_transfer.filter(
        (F.col("contract_type") == "ERC_20") & F.col("transfer_type").isin("transfer", "mint")
    )
    return based_running_total(
        _first_receipts(events, F.col("receiver_evm_address"), end), "t", period, start, end
    )


def total_erc1155_accounts(
    erc_token_transfer: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Running total of EVM addresses (lower-cased) by their first receipt of
    an ERC-1155 token, any transfer kind."""
    check_period(period)
    events = erc_token_transfer.filter(F.col("contract_type") == "ERC_1155")
    return based_running_total(
        _first_receipts(events, F.lower("receiver_evm_address"), end), "t", period, start, end
    )


ARRIVAL_SCHEMA = "population string, member string, arrived_ns long"


def arrivals(entity: DataFrame, erc_token_transfer: DataFrame, after: int, upto: int) -> DataFrame:
    """When each member joined each population that nobody leaves, from the events
    after ``after`` and up to ``upto``: ``population`` (the name of its running
    total), ``member`` and ``arrived_ns``, the earliest of these events.

    ``member`` is an account's num, a contract's id or an EVM address, as text."""
    created, at = F.col("created_timestamp"), F.col("consensus_timestamp")
    account, ecdsa = F.col("type") == "ACCOUNT", is_ecdsa()
    entities = entity.filter((created > after) & (created <= upto)).select(
        F.explode(F.array_compact(F.array(
            F.when(account, F.lit("total_accounts")),
            F.when(account & ecdsa, F.lit("total_ecdsa_accounts")),
            F.when(account & ecdsa & has_real_evm_address(), F.lit("total_ecdsa_accounts_real_evm")),
            F.when(account & is_ed25519(), F.lit("total_ed25519_accounts")),
            F.when(F.col("type") == "CONTRACT", F.lit("total_smart_contracts"))))).alias("population"),
        F.when(account, F.col("num")).otherwise(F.col("id")).cast("string").alias("member"), created.alias("at"))
    erc20 = (F.col("contract_type") == "ERC_20") & F.col("transfer_type").isin("transfer", "mint")
    receiver = F.col("receiver_evm_address")
    receipts = erc_token_transfer.filter((at > after) & (at <= upto) & (erc20 | (F.col("contract_type") == "ERC_1155"))).select(
        F.when(erc20, F.lit("total_erc20_accounts")).otherwise(F.lit("total_erc1155_accounts")).alias("population"),
        F.when(erc20, receiver).otherwise(F.lower(receiver)).alias("member"), at.alias("at"))
    return (entities.unionByName(receipts.filter(is_real_address(F.col("member"))))
            .groupBy("population", "member").agg(F.min("at").alias("arrived_ns")))


def totals_of_arrivals(arrived: DataFrame, period: str = "day", start: int = DEFAULT_START_NS,
                       end: int = DEFAULT_END_NS) -> DataFrame:
    """The running total of each population from the table of arrivals."""
    check_period(period)
    rows = arrived.select(F.col("population").alias("name"), F.col("arrived_ns").alias("t"))
    return based_running_total(rows, "t", period, start, end, named=True)


HOLDER_SERIES = {
    "ERC_721": "total_erc721_accounts",
    "ERC_1400": "total_erc1400_accounts",
    "ERC_3643": "total_erc3643_accounts",
}


def total_erc_holder_accounts(
    erc_token_transfer: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Running totals of addresses that now hold an ERC-721, ERC-1400 or
    ERC-3643 token, dated by their earliest receipt (up to ``end``) of a
    token of that type they hold. Balances are units received minus units
    sent over all rows, with exact duplicate rows counted once."""
    check_period(period)
    rows = erc_token_transfer.filter(F.col("contract_type").isin(*HOLDER_SERIES)).distinct()
    units = F.when(F.col("contract_type") == "ERC_721", F.lit(1).cast("decimal(38,0)")).otherwise(
        F.col("amount")
    )
    legs = rows.select(
        "contract_type", "token_id",
        F.explode(F.array(
            F.struct(F.lower("receiver_evm_address").alias("address"), units.alias("units"),
                     F.col("consensus_timestamp").alias("received_at")),
            F.struct(F.lower("sender_evm_address").alias("address"), (-units).alias("units"),
                     F.lit(None).cast("long").alias("received_at")),
        )).alias("leg"),
    ).select("contract_type", "token_id", "leg.*").filter(is_real_address(F.col("address")))
    holdings = (
        legs.groupBy("contract_type", "address", "token_id")
        .agg(
            F.sum("units").alias("balance"),
            F.min(F.when(F.col("received_at") <= F.lit(int(end)), F.col("received_at"))).alias("first"),
        )
        .filter((F.col("balance") > 0) & F.col("first").isNotNull())
    )
    name = F.create_map(*[x for k, v in HOLDER_SERIES.items() for x in (F.lit(k), F.lit(v))])
    arrivals = holdings.groupBy("contract_type", "address").agg(F.min("first").alias("t")).select(
        name[F.col("contract_type")].alias("name"), "t"
    )
    return based_running_total(arrivals, "t", period, start, end, named=True)


# Reference SQL (DuckDB) for the default arguments (period day, start 0,
# so every arrival lies inside the window).
_BASED_SQL = """
WITH arr AS ({arrivals}),
n AS (SELECT {keys} t - t % 86400000000000 AS start_ns, count(*) AS n FROM arr
      WHERE t BETWEEN 0 AND 1767225600000000000 GROUP BY ALL),
b AS (SELECT {keys} count(*) AS base FROM arr WHERE t < 0 GROUP BY ALL)
SELECT {nkeys} n.start_ns,
       lead(n.start_ns) OVER (PARTITION BY {part} ORDER BY n.start_ns) AS end_ns,
       CAST(coalesce({base}, 0) + sum(n.n) OVER (PARTITION BY {part} ORDER BY n.start_ns) AS BIGINT) AS total
FROM n {join}
"""


def _based_sql(arrivals: str, named: bool) -> str:
    if named:
        return _BASED_SQL.format(arrivals=arrivals, keys="name,", nkeys="n.name,", part="n.name",
                                 base="b.base", join="LEFT JOIN b USING (name)")
    return _BASED_SQL.format(arrivals=arrivals, keys="", nkeys="", part="1",
                             base="(SELECT max(base) FROM b)", join="")


TOTAL_ACCOUNTS_BY_KEY_TYPE_SQL = _based_sql("""
  WITH r AS (
    SELECT num, created_timestamp AS t, type, key, public_key, evm_address, shard, realm
    FROM entity WHERE type = 'ACCOUNT' AND created_timestamp IS NOT NULL
      AND created_timestamp <= 1767225600000000000),
  named AS (
    SELECT 'total_accounts' AS name, * FROM r
    UNION ALL SELECT 'total_ecdsa_accounts', * FROM r WHERE public_key LIKE '02%' OR public_key LIKE '03%'
    UNION ALL SELECT 'total_ecdsa_accounts_real_evm', * FROM r
      WHERE (public_key LIKE '02%' OR public_key LIKE '03%') AND evm_address IS NOT NULL
        AND hex(evm_address) <> lpad(hex(shard), 8, '0') || lpad(hex(realm), 16, '0') || lpad(hex(num), 16, '0')
    UNION ALL SELECT 'total_ed25519_accounts', * FROM r WHERE hex(key) LIKE '1220%')
  SELECT name, num, t < 0 AS before, min(t) AS t FROM named GROUP BY 1, 2, 3""", True)

TOTAL_SMART_CONTRACTS_SQL = _based_sql("""
  SELECT created_timestamp AS t FROM entity WHERE type = 'CONTRACT' AND created_timestamp IS NOT NULL""", False)

TOTAL_ERC20_ACCOUNTS_SQL = _based_sql("""
  SELECT receiver_evm_address, min(consensus_timestamp) AS t FROM erc_token_transfer
  WHERE contract_type = 'ERC_20' AND transfer_type IN ('transfer', 'mint')
    AND consensus_timestamp <= 1767225600000000000
    AND receiver_evm_address IS NOT NULL AND receiver_evm_address <> '0x0000000000000000000000000000000000000000'
  GROUP BY 1""", False)

TOTAL_ERC1155_ACCOUNTS_SQL = _based_sql("""
  SELECT lower(receiver_evm_address), min(consensus_timestamp) AS t FROM erc_token_transfer
  WHERE contract_type = 'ERC_1155' AND consensus_timestamp <= 1767225600000000000
    AND receiver_evm_address IS NOT NULL
    AND lower(receiver_evm_address) <> '0x0000000000000000000000000000000000000000'
  GROUP BY 1""", False)

TOTAL_ERC_HOLDER_ACCOUNTS_SQL = _based_sql("""
  WITH d AS (SELECT DISTINCT * FROM erc_token_transfer WHERE contract_type IN ('ERC_721', 'ERC_1400', 'ERC_3643')),
  legs AS (
    SELECT contract_type, token_id, lower(receiver_evm_address) AS address,
           CASE WHEN contract_type = 'ERC_721' THEN 1 ELSE amount END AS units, consensus_timestamp AS received_at
    FROM d
    UNION ALL
    SELECT contract_type, token_id, lower(sender_evm_address),
           -(CASE WHEN contract_type = 'ERC_721' THEN 1 ELSE amount END), NULL
    FROM d),
h AS (
  SELECT contract_type, address, token_id, sum(units) AS balance,
         min(CASE WHEN received_at <= 1767225600000000000 THEN received_at END) AS first
  FROM legs
  WHERE address IS NOT NULL AND address <> '0x0000000000000000000000000000000000000000'
  GROUP BY 1, 2, 3)
  SELECT CASE contract_type WHEN 'ERC_721' THEN 'total_erc721_accounts' WHEN 'ERC_1400' THEN 'total_erc1400_accounts'
              ELSE 'total_erc3643_accounts' END AS name, address, min(first) AS t
  FROM h WHERE balance > 0 AND first IS NOT NULL GROUP BY 1, 2""", True)

POPULATION_ARRIVALS_SQL = """
WITH accounts AS (
  SELECT *, public_key LIKE '02%' OR public_key LIKE '03%' AS ecdsa FROM entity WHERE type = 'ACCOUNT'),
members AS (
  SELECT 'total_accounts' AS population, CAST(num AS VARCHAR) AS member, created_timestamp AS t FROM accounts
  UNION ALL SELECT 'total_ecdsa_accounts', CAST(num AS VARCHAR), created_timestamp FROM accounts WHERE ecdsa
  UNION ALL SELECT 'total_ecdsa_accounts_real_evm', CAST(num AS VARCHAR), created_timestamp FROM accounts
    WHERE ecdsa AND evm_address IS NOT NULL
      AND hex(evm_address) <> lpad(hex(shard), 8, '0') || lpad(hex(realm), 16, '0') || lpad(hex(num), 16, '0')
  UNION ALL SELECT 'total_ed25519_accounts', CAST(num AS VARCHAR), created_timestamp FROM accounts WHERE hex(key) LIKE '1220%'
  UNION ALL SELECT 'total_smart_contracts', CAST(id AS VARCHAR), created_timestamp FROM entity WHERE type = 'CONTRACT'
  UNION ALL SELECT 'total_erc20_accounts', receiver_evm_address, consensus_timestamp FROM erc_token_transfer
    WHERE contract_type = 'ERC_20' AND transfer_type IN ('transfer', 'mint')
  UNION ALL SELECT 'total_erc1155_accounts', lower(receiver_evm_address), consensus_timestamp FROM erc_token_transfer
    WHERE contract_type = 'ERC_1155')
SELECT population, member, min(t) AS arrived_ns FROM members
WHERE t <= 1767225600000000000 AND member IS NOT NULL AND member <> '0x0000000000000000000000000000000000000000'
GROUP BY 1, 2
"""
