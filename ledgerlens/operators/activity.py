"""Active accounts and contracts per calendar period.

Each count is exact. The transaction facts are first reduced to distinct
``(bucket, payer)`` pairs - a map-side partial aggregate, so a payer that
sends a tenth of all transactions becomes one row per bucket before any
shuffle - and only then semi-joined to the entity table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import DEFAULT_END_NS, DEFAULT_NOW_NS, DEFAULT_START_NS, DEV_TYPES, SUCCESS
from ..functions.keys import is_ecdsa, is_ed25519
from ..functions.periods import bucket_start, check_period
from ..functions.series import close_calendar, close_open, finish, in_window


def _payer_buckets(txn: DataFrame, period: str, start: int, end: int, cond=None) -> DataFrame:
    t = txn.filter(in_window("consensus_timestamp", start, end))
    if cond is not None:
        t = t.filter(cond)
    return (
        t.select(bucket_start("consensus_timestamp", period).alias("start_ns"),
                 F.col("payer_account_id").alias("payer"))
        .distinct()
    )


def _non_contracts(entity: DataFrame) -> DataFrame:
    return entity.filter(F.col("type") != "CONTRACT").select(F.col("id").alias("payer"))


def _with_entities(pairs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the reduced pairs whose payer is in ``ids``. Entity ids are
    unique, so an inner join equals a semi-join; unlike a semi-join, the
    optimizer does not push it below the (bucket, payer) reduction, so raw
    transactions are never shuffled by payer."""
    return pairs.join(ids, "payer")


def _count_per_bucket(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("start_ns").agg(F.count(F.lit(1)).alias("total"))


def active_developer_accounts(
    txn: DataFrame, entity: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct payers of successful developer-type transactions whose entity
    exists and is not a contract."""
    check_period(period)
    pairs = _with_entities(_payer_buckets(
        txn, period, start, end, (F.col("result") == SUCCESS) & F.col("type").isin(*DEV_TYPES)
    ), _non_contracts(entity))
    return finish(close_open(_count_per_bucket(pairs)))


def active_retail_accounts(
    txn: DataFrame, entity: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS, scope: str = "window",
) -> DataFrame:
    """Distinct non-contract payers of successful transactions, leaving out
    every payer with a successful developer transaction anywhere in
    ``[start, end]`` (so a longer window can lower a bucket's count). With
    ``scope="bucket"`` only a developer transaction in the same bucket
    excludes a payer, so incremental loads and backfills agree."""
    check_period(period)
    if scope not in ("window", "bucket"):
        raise ValueError("scope is 'window' or 'bucket'")
    t = txn.filter(in_window("consensus_timestamp", start, end) & (F.col("result") == SUCCESS))
    reduced = (
        t.select(
            bucket_start("consensus_timestamp", period).alias("start_ns"),
            F.col("payer_account_id").alias("payer"),
            F.col("type").isin(*DEV_TYPES).alias("dev"),
        )
        .groupBy("payer", "start_ns")
        .agg(F.max("dev").alias("dev"))
    )
    # One row per payer and bucket, so this window is bounded by the number
    # of buckets even for the busiest payer.
    flagged = reduced.withColumn(
        "ever_dev", F.max("dev").over(Window.partitionBy("payer")) if scope == "window" else F.col("dev"))
    pairs = _with_entities(flagged.filter(~F.col("ever_dev")).select("start_ns", "payer"),
                           _non_contracts(entity))
    return finish(close_open(_count_per_bucket(pairs)))


def active_smart_contracts(
    contract_result: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct contracts with a successful execution."""
    check_period(period)
    agg = (
        contract_result.filter(
            in_window("consensus_timestamp", start, end)
            & (F.col("transaction_result") == SUCCESS)
            & F.col("contract_id").isNotNull()
        )
        .select(bucket_start("consensus_timestamp", period).alias("start_ns"), "contract_id")
        .groupBy("start_ns")
        .agg(F.count_distinct("contract_id").alias("total"))
    )
    return finish(close_open(agg))


def active_accounts(
    txn: DataFrame, entity: DataFrame, contract_result: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS, now: int = DEFAULT_NOW_NS,
) -> DataFrame:
    """Developer + retail + contract counts per complete calendar period,
    newest first. A sum of three counts, not a distinct count.

    Developer and retail counts come from one reduction of the successful
    transactions to (payer, bucket, had a developer transaction)."""
    check_period(period)
    t = txn.filter(in_window("consensus_timestamp", start, end) & (F.col("result") == SUCCESS))
    reduced = (
        t.select(bucket_start("consensus_timestamp", period).alias("start_ns"),
                 F.col("payer_account_id").alias("payer"), F.col("type").isin(*DEV_TYPES).alias("dev"))
        .groupBy("payer", "start_ns").agg(F.max("dev").alias("dev"))
        .join(_non_contracts(entity), "payer")
        .withColumn("ever_dev", F.max("dev").over(Window.partitionBy("payer")))
    )
    # A bucket with neither developers nor retail payers has no row, as if
    # both counts were absent.
    people = reduced.groupBy("start_ns").agg(
        (F.count_if("dev") + F.count_if(~F.col("ever_dev"))).alias("total")).filter(F.col("total") > 0)
    contracts = active_smart_contracts(contract_result, period, start, end).select("start_ns", "total")
    summed = people.unionByName(contracts).groupBy("start_ns").agg(F.sum("total").alias("total"))
    out = close_calendar(summed, period).filter(F.col("end_ns") <= F.lit(int(now)))
    return finish(out).orderBy(F.col("start_ns").desc())


def _keyed_payers(
    txn: DataFrame, entity: DataFrame, key_cond, period: str, start: int, end: int
) -> DataFrame:
    check_period(period)
    accounts = entity.filter(
        (F.col("type") == "ACCOUNT")
        & F.col("created_timestamp").isNotNull()
        & key_cond
    ).select(F.col("id").alias("payer"))
    pairs = _with_entities(_payer_buckets(txn, period, start, end), accounts)
    return finish(close_open(_count_per_bucket(pairs)))


def active_ecdsa_accounts(
    txn: DataFrame, entity: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct payers (any result) whose account has an ECDSA public key."""
    return _keyed_payers(txn, entity, F.col("key").isNotNull() & is_ecdsa(), period, start, end)


def active_ed25519_accounts(
    txn: DataFrame, entity: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS,
) -> DataFrame:
    """Distinct payers (any result) whose account key is ED25519."""
    return _keyed_payers(txn, entity, is_ed25519(), period, start, end)


ACTIVITY_SERIES = ("active_developer_accounts", "active_retail_accounts", "active_smart_contracts",
                   "active_accounts", "active_ecdsa_accounts", "active_ed25519_accounts")


def activity_metrics(
    txn: DataFrame, entity: DataFrame, contract_result: DataFrame, period: str = "day",
    start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS, now: int = DEFAULT_NOW_NS,
) -> DataFrame:
    """The six activity series, each as its own query defines it, from one
    reduction of the transactions to (payer, bucket) with success and
    developer flags, joined once to the payers' entity flags."""
    return activity_of_members(active_members(
        txn.filter(in_window("consensus_timestamp", start, end)),
        contract_result.filter(in_window("consensus_timestamp", start, end)), period), entity, period, now)


MEMBER_SCHEMA = "start_ns long, contract boolean, member long, ok boolean, dev boolean"


def merged_members(rows: DataFrame) -> DataFrame:
    """One row per bucket and member."""
    return rows.groupBy("start_ns", "contract", "member").agg(F.max("ok").alias("ok"), F.max("dev").alias("dev"))


def active_members(txn: DataFrame, contract_result: DataFrame, period: str = "day") -> DataFrame:
    """Every payer and every successfully executed contract of each period, once.
    ``ok`` says if the payer had a successful transaction, ``dev`` if one of a
    developer type."""
    ok, bucket = F.col("result") == SUCCESS, bucket_start("consensus_timestamp", period).alias("start_ns")
    payers = txn.select(bucket, F.lit(False).alias("contract"), F.col("payer_account_id").alias("member"), ok.alias("ok"),
                        (ok & F.col("type").isin(*DEV_TYPES)).alias("dev"))
    contracts = contract_result.filter((F.col("transaction_result") == SUCCESS) & F.col("contract_id").isNotNull()).select(
        bucket, F.lit(True).alias("contract"), F.col("contract_id").alias("member"), F.lit(True).alias("ok"),
        F.lit(False).alias("dev"))
    return merged_members(payers.unionByName(contracts))


def activity_of_members(members: DataFrame, entity: DataFrame, period: str = "day",
                        now: int = DEFAULT_NOW_NS) -> DataFrame:
    """The six activity series from the active members of these or of shorter
    periods that make them up."""
    check_period(period)
    members = merged_members(members.withColumn("start_ns", bucket_start("start_ns", period)))
    pairs = members.filter(~F.col("contract")).withColumnRenamed("member", "payer")
    account = (F.col("type") == "ACCOUNT") & F.col("created_timestamp").isNotNull()
    flags = entity.select(
        F.col("id").alias("payer"), (F.col("type") != "CONTRACT").alias("person"),
        F.coalesce(account & F.col("key").isNotNull() & is_ecdsa(), F.lit(False)).alias("ecdsa"),
        F.coalesce(account & is_ed25519(), F.lit(False)).alias("ed25519"),
    )
    reduced = pairs.join(flags, "payer").withColumn(
        "ever_dev", F.max("dev").over(Window.partitionBy("payer")))
    person = F.col("person")
    wide = reduced.groupBy("start_ns").agg(
        F.count_if(person & F.col("dev")).alias("active_developer_accounts"),
        F.count_if(person & F.col("ok") & ~F.col("ever_dev")).alias("active_retail_accounts"),
        F.count_if("ecdsa").alias("active_ecdsa_accounts"),
        F.count_if("ed25519").alias("active_ed25519_accounts"),
    )
    payers = wide.unpivot("start_ns", ["active_developer_accounts", "active_retail_accounts",
                                       "active_ecdsa_accounts", "active_ed25519_accounts"], "name", "total")
    contracts = members.filter("contract").groupBy("start_ns").agg(F.count("*").alias("total")).select(
        F.lit("active_smart_contracts").alias("name"), "start_ns", "total")
    series = payers.filter(F.col("total") > 0).unionByName(contracts)
    opened = close_open(series, ["name"])
    summed = (series.filter(F.col("name").isin("active_developer_accounts", "active_retail_accounts",
                                               "active_smart_contracts"))
              .groupBy("start_ns").agg(F.sum("total").alias("total")))
    total = close_calendar(summed, period).filter(F.col("end_ns") <= F.lit(int(now))).select(
        F.lit("active_accounts").alias("name"), "start_ns", "end_ns", "total")
    return finish(opened.unionByName(total), named=True)


# Reference SQL (DuckDB) for the default arguments: period day, the whole
# span up to 2026-01-01.
ACTIVE_DEVELOPER_ACCOUNTS_SQL = """
SELECT start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, total FROM (
  SELECT consensus_timestamp - consensus_timestamp % 86400000000000 AS start_ns,
         count(DISTINCT payer_account_id) AS total
  FROM txn
  WHERE consensus_timestamp BETWEEN 0 AND 1767225600000000000 AND result = 22
    AND type IN (8, 9, 24, 25, 29, 36, 37, 58)
    AND payer_account_id IN (SELECT id FROM entity WHERE type <> 'CONTRACT')
  GROUP BY 1)
"""

ACTIVE_RETAIL_ACCOUNTS_SQL = """
WITH ok AS (
  SELECT * FROM txn WHERE consensus_timestamp BETWEEN 0 AND 1767225600000000000 AND result = 22),
dev AS (SELECT DISTINCT payer_account_id FROM ok WHERE type IN (8, 9, 24, 25, 29, 36, 37, 58))
SELECT start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, total FROM (
  SELECT consensus_timestamp - consensus_timestamp % 86400000000000 AS start_ns,
         count(DISTINCT payer_account_id) AS total
  FROM ok
  WHERE payer_account_id IN (SELECT id FROM entity WHERE type <> 'CONTRACT')
    AND payer_account_id NOT IN (SELECT payer_account_id FROM dev)
  GROUP BY 1)
"""

ACTIVE_SMART_CONTRACTS_SQL = """
SELECT start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, total FROM (
  SELECT consensus_timestamp - consensus_timestamp % 86400000000000 AS start_ns,
         count(DISTINCT contract_id) AS total
  FROM contract_result
  WHERE consensus_timestamp BETWEEN 0 AND 1767225600000000000 AND transaction_result = 22
    AND contract_id IS NOT NULL
  GROUP BY 1)
"""

ACTIVE_ACCOUNTS_SQL = f"""
WITH parts AS (
  SELECT start_ns, total FROM ({ACTIVE_DEVELOPER_ACCOUNTS_SQL})
  UNION ALL SELECT start_ns, total FROM ({ACTIVE_RETAIL_ACCOUNTS_SQL})
  UNION ALL SELECT start_ns, total FROM ({ACTIVE_SMART_CONTRACTS_SQL}))
SELECT start_ns, start_ns + 86400000000000 AS end_ns, CAST(sum(total) AS BIGINT) AS total
FROM parts GROUP BY start_ns
HAVING start_ns + 86400000000000 <= 1767225600000000000
ORDER BY start_ns DESC
"""

_KEYED_PAYERS_SQL = """
SELECT start_ns, lead(start_ns) OVER (ORDER BY start_ns) AS end_ns, total FROM (
  SELECT consensus_timestamp - consensus_timestamp % 86400000000000 AS start_ns,
         count(DISTINCT payer_account_id) AS total
  FROM txn
  WHERE consensus_timestamp BETWEEN 0 AND 1767225600000000000
    AND payer_account_id IN (
      SELECT id FROM entity WHERE type = 'ACCOUNT' AND created_timestamp IS NOT NULL AND {cond})
  GROUP BY 1)
"""
ACTIVE_ECDSA_ACCOUNTS_SQL = _KEYED_PAYERS_SQL.format(
    cond="key IS NOT NULL AND (public_key LIKE '02%' OR public_key LIKE '03%')")
ACTIVE_ED25519_ACCOUNTS_SQL = _KEYED_PAYERS_SQL.format(cond="hex(key) LIKE '1220%'")
