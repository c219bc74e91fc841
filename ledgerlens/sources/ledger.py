"""Typed access to the ledger tables stored as Parquet under one folder.

``Ledger`` reads each table with its declared schema, so Catalyst prunes
columns and pushes the nanosecond-range filters of every metric into the
Parquet scan (row-group statistics on ``consensus_timestamp``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..constants import DEFAULT_END_NS, DEFAULT_START_NS
from ..functions.periods import DAY_NS
from .schemas import TABLES, TXN

# Event tables and the nanosecond column that orders them.
TIME_COLUMNS = {
    "txn": "consensus_timestamp",
    "crypto_transfer": "consensus_timestamp",
    "contract_result": "consensus_timestamp",
    "token_transfer": "consensus_timestamp",
    "erc_token_transfer": "consensus_timestamp",
    "topic_message": "consensus_timestamp",
    "contract_log": "consensus_timestamp",
}


def _day(t_ns: int) -> str:
    import datetime as dt

    return (dt.date(1970, 1, 1) + dt.timedelta(days=t_ns // DAY_NS)).isoformat()


class Ledger:
    """The ledger tables of one folder: ``<root>/<table>.parquet``.

    Large deployments partition the event tables by UTC day; name that
    partition column (values ``yyyy-MM-dd``) as ``day_partition`` and
    :meth:`scan` adds a day predicate to every time window, so Spark prunes
    whole partitions before it lists or schedules their files."""

    def __init__(self, spark: SparkSession, root: str, day_partition: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.day_partition = day_partition

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _schema(self, name: str) -> StructType:
        fields = list(TABLES[name].fields)
        if self.day_partition and name in TIME_COLUMNS:
            fields.append(StructField(self.day_partition, StringType()))
        return StructType(fields)

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.schema(self._schema(name)).parquet(self.path(name))
        return df.select(*TABLES[name].fieldNames()) if self.day_partition and name in TIME_COLUMNS else df

    def scan(self, name: str, start: int | None = None, end: int | None = None) -> DataFrame:
        """An event table limited to ``start <= t <= end`` (None leaves a side
        open), with the matching day-partition predicate when the tables are
        partitioned by day."""
        t = F.col(TIME_COLUMNS[name])
        df = self.spark.read.schema(self._schema(name)).parquet(self.path(name))
        cond = t.isNotNull()
        if start is not None:
            cond = cond & (t >= F.lit(int(start)))
        if end is not None:
            cond = cond & (t <= F.lit(int(end)))
        if self.day_partition:
            day = F.col(self.day_partition)
            if start is not None:
                cond = cond & (day >= F.lit(_day(int(start))))
            if end is not None:
                cond = cond & (day <= F.lit(_day(int(end))))
        return df.filter(cond).select(*TABLES[name].fieldNames())

    @cached_property
    def txn(self) -> DataFrame:
        return self.table("txn")

    @cached_property
    def crypto_transfer(self) -> DataFrame:
        return self.table("crypto_transfer")

    @cached_property
    def entity(self) -> DataFrame:
        return self.table("entity")

    @cached_property
    def contract_result(self) -> DataFrame:
        return self.table("contract_result")

    @cached_property
    def token(self) -> DataFrame:
        return self.table("token")

    @cached_property
    def token_account(self) -> DataFrame:
        return self.table("token_account")

    @cached_property
    def token_transfer(self) -> DataFrame:
        return self.table("token_transfer")

    @cached_property
    def nft(self) -> DataFrame:
        return self.table("nft")

    @cached_property
    def nft_history(self) -> DataFrame:
        return self.table("nft_history")

    @cached_property
    def erc_token_transfer(self) -> DataFrame:
        return self.table("erc_token_transfer")

    @cached_property
    def feed_document(self) -> DataFrame:
        return self.table("feed_document")

    @cached_property
    def metric(self) -> DataFrame:
        return self.table("metric")


def ledger_scan(
    txn: DataFrame, start: int = DEFAULT_START_NS, end: int = DEFAULT_END_NS
) -> DataFrame:
    """Typed, time-bounded read of the transaction table.

    Keeps ``start <= consensus_timestamp <= end`` and rejects rows whose
    required (non-nullable) columns are NULL; every other row, repeated or
    late, passes unchanged with its declared types.
    """
    required = [f.name for f in TXN.fields if not f.nullable]
    cond = (F.col("consensus_timestamp") >= F.lit(int(start))) & (
        F.col("consensus_timestamp") <= F.lit(int(end))
    )
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return txn.filter(cond).select(*[F.col(f.name).cast(f.dataType) for f in TXN.fields])


# Reference SQL (DuckDB) for the default window.
LEDGER_SCAN_SQL = """
SELECT consensus_timestamp, payer_account_id, type, result, charged_tx_fee, nft_transfer FROM txn
WHERE consensus_timestamp BETWEEN 0 AND 1767225600000000000
  AND payer_account_id IS NOT NULL AND type IS NOT NULL AND result IS NOT NULL
"""
