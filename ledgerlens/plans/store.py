"""The metric store: ``(name, period, start_ns, end_ns, total)``, unique on
all but ``total``.

Parquet has no MERGE or DELETE, so the store is copy-on-write: every change
(upsert, retention) writes a complete new version folder, sorted by
series, and returns a handle to it. A reader keeps using
the version it was given; a write that dies half-way (a lost executor, a
failing metric) leaves an unreferenced folder and the previous version
intact. The store holds one row per metric and bucket, which grows with
time and the number of metrics, not with ledger volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import bucket_start_value
from ..sources.schemas import METRIC, METRIC_DESCRIPTION
from .versions import newest_version, next_version

KEY = ["name", "period", "start_ns", "end_ns"]
COLUMNS = ["name", "period", "start_ns", "end_ns", "total"]


def normalize(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("name").cast("string"), F.col("period").cast("string"), F.col("start_ns").cast("long"),
        F.col("end_ns").cast("long"), F.col("total").cast("long"),
    )


def upsert(store: DataFrame, rows: DataFrame) -> DataFrame:
    """The store after inserting ``rows``: a row whose key is stored replaces
    that row's total, other rows are added, stored rows not in the batch
    stay. A batch with a repeated key keeps the greatest total once."""
    batch = normalize(rows).groupBy(*KEY).agg(F.max("total").alias("total"))
    kept = normalize(store).join(batch.select(*KEY), KEY, "left_anti")
    return kept.unionByName(batch)


def cursors(store: DataFrame) -> DataFrame:
    """Resume point of each series: its greatest ``end_ns``, else 0."""
    return store.groupBy("name", "period").agg(
        F.coalesce(F.max("end_ns"), F.lit(0)).cast("long").alias("cursor_ns"))


def latest(store: DataFrame, name: str = "total_transactions", period: str = "day", n: int = 10) -> DataFrame:
    """The ``n`` newest rows of one series with their bounds as timestamps."""
    def ts(c):
        return F.timestamp_micros(F.expr(f"({c} - pmod({c}, 1000)) div 1000"))
    rows = store.filter((F.col("name") == name) & (F.col("period") == period))
    return (
        rows.orderBy(F.col("start_ns").desc(), F.col("end_ns").desc()).limit(int(n))
        .select(*COLUMNS, ts("start_ns").alias("start_date"), ts("end_ns").alias("end_date"))
        .orderBy(F.col("start_ns").desc(), F.col("end_ns").desc())
    )


def expire(store: DataFrame, name: str, period: str, cut: int) -> DataFrame:
    """The store without rows of (name, period) whose range ends before ``cut``."""
    doomed = (F.col("name") == name) & (F.col("period") == period) & (F.col("end_ns") < F.lit(int(cut)))
    return store.filter(~doomed)


def retention_cut(now: int, hours: int = 72) -> int:
    """Start of the minute holding ``now``, less ``hours``."""
    return bucket_start_value(now, "minute") - hours * 3600 * 10**9


class MetricStore:
    """One version of a metric store.

    ``path`` is the version being read; new versions are written under
    ``root``. A store may start from any metric table (for example one
    exported by an earlier system): it is only ever read, never changed.
    """

    def __init__(self, spark: SparkSession, path: str, root: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.root = (root or self.path.rsplit("/", 1)[0]).rstrip("/")

    def read(self) -> DataFrame:
        return self.spark.read.schema(METRIC).parquet(self.path).select(*COLUMNS)

    @classmethod
    def open(cls, spark: SparkSession, root: str, table_path: str) -> MetricStore:
        """The newest complete version under ``root``, so that a later process
        resumes where an earlier one stopped; the table at ``table_path`` if
        nothing has been stored there yet."""
        return cls(spark, newest_version(spark, root) or table_path, root)

    def write(self, rows: DataFrame, path: str) -> MetricStore:
        """Write ``rows`` as a complete version at ``path``. Rows are hash
        partitioned by series and sorted within each file, so a file holds
        whole series and Parquet statistics let a read of one series skip
        the rest."""
        (normalize(rows).repartition("period", "name")
         .sortWithinPartitions("period", "name", "start_ns", "end_ns")
         .write.mode("errorifexists").parquet(path))
        return MetricStore(self.spark, path, self.root)

    def upsert(self, rows: DataFrame) -> MetricStore:
        return self.write(upsert(self.read(), rows), next_version(self.root))

    def replace(self, frame: DataFrame) -> MetricStore:
        """Write an already-derived full store frame as the next version."""
        return self.write(frame, next_version(self.root))


def import_metric_csv(store: MetricStore, path: str) -> MetricStore:
    """Merge a headed metric CSV file set (as written by
    :func:`ledgerlens.sources.metric_csv.write_metric_csv`) into the store."""
    from ..sources.metric_csv import read_metric_csv

    return store.upsert(read_metric_csv(store.spark, path))


def upsert_descriptions(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Descriptions upserted by name: a new row replaces the stored one."""
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in METRIC_DESCRIPTION.fields])
    if current is None:
        return rows
    return current.join(rows.select("name"), "name", "left_anti").unionByName(rows)


def catalog(store: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Distinct stored names with their description and methodology."""
    names = store.select("name").distinct()
    return names.join(descriptions, "name", "left").select("name", "description", "methodology")
