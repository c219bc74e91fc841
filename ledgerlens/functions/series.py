"""Metric series: bucketing, range closing, running totals and spines.

A series is a DataFrame ``(start_ns, end_ns, total)``, optionally keyed by
``name``. Windows here only ever run on rows already aggregated to one per
bucket (and are partitioned by ``name`` when several series share a frame),
so they never see raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .periods import add_periods, add_periods_sql, bucket_start_value, check_period
from .periods import periods_between

SERIES_COLUMNS = ["start_ns", "end_ns", "total"]
NAMED_COLUMNS = ["name", "start_ns", "end_ns", "total"]
STORE_COLUMNS = ["name", "period", "start_ns", "end_ns", "total"]


def in_window(c: str, start: int | None, end: int | None) -> Column:
    """``start <= c <= end``, both ends inclusive; None leaves a side open.
    Built as one SQL expression (a single call into the JVM)."""
    parts = [f"{c} IS NOT NULL"]
    if start is not None:
        parts.append(f"{c} >= {int(start)}")
    if end is not None:
        parts.append(f"{c} <= {int(end)}")
    return F.expr(" AND ".join(parts))


def _order(partition: Sequence[str] | None):
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return w.orderBy("start_ns")


def close_open(df: DataFrame, partition: Sequence[str] | None = None) -> DataFrame:
    """end_ns = the next row's start_ns; NULL for the last row."""
    return df.withColumn("end_ns", F.lead("start_ns").over(_order(partition)))


def close_at(df: DataFrame, last_end: int, partition: Sequence[str] | None = None) -> DataFrame:
    """end_ns = the next row's start_ns; ``last_end`` for the last row."""
    return df.withColumn(
        "end_ns", F.coalesce(F.lead("start_ns").over(_order(partition)), F.lit(int(last_end)))
    )


def close_calendar(df: DataFrame, period: str) -> DataFrame:
    """end_ns = start_ns plus one calendar period."""
    return df.withColumn("end_ns", add_periods("start_ns", period, 1))


def running_total(df: DataFrame, c: str, out: str, partition: Sequence[str] | None = None) -> DataFrame:
    w = _order(partition).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(c).over(w))


def finish(df: DataFrame, named: bool = False) -> DataFrame:
    """The series columns in order, typed (one projection)."""
    return df.selectExpr(
        *(["CAST(name AS STRING) AS name"] if named else []),
        "CAST(start_ns AS BIGINT) AS start_ns", "CAST(end_ns AS BIGINT) AS end_ns",
        "CAST(total AS BIGINT) AS total",
    )


def as_store_rows(df: DataFrame, name: str | None, period: str) -> DataFrame:
    """Label a series with its name (unless it has one) and period."""
    if name is not None:
        df = df.withColumn("name", F.lit(name))
    return df.select(
        F.col("name").cast("string"),
        F.lit(period).alias("period"),
        F.col("start_ns").cast("long"),
        F.col("end_ns").cast("long"),
        F.col("total").cast("long"),
    )


def spine(spark: SparkSession, first_ns: int, last_ns: int, period: str) -> DataFrame:
    """Every bucket start from the bucket of ``first_ns`` to the bucket of
    ``last_ns``: one row per period, made with ``spark.range``."""
    check_period(period)
    a = bucket_start_value(first_ns, period)
    b = bucket_start_value(last_ns, period)
    n = periods_between(a, b, period)
    return spark.range(n).select(F.expr(add_periods_sql(str(a), period, "id")).alias("start_ns"))


def rounded_mean(c: str) -> Column:
    """Exact mean of a non-negative integer column, rounded half away from
    zero: (2 * sum + n) div (2 * n), summed as decimal so it cannot overflow."""
    s = f"sum(CAST({c} AS DECIMAL(38,0)))"
    n = f"count({c})"
    return F.expr(f"CAST((2 * {s} + {n}) div (2 * {n}) AS BIGINT)")
