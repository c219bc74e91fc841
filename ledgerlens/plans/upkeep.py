"""Upkeep of the metric store: find what is wrong in it, and recompute a past range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..constants import DEFAULT_END_NS, LEDGER_ACTIVITY_START_NS
from ..functions.periods import DAY_NS, HOUR_NS, bucket_start_value, check_period
from ..functions.series import as_store_rows
from ..operators.transactions import NEW_CATEGORY_SERIES, TXN_BUCKET_SERIES, period_transaction_metrics

SERIES = ["name", "period"]


def audit(metric: DataFrame, txn: DataFrame) -> DataFrame:
    """Findings in the store, one row each: ``empty_range``, ``gap``,
    ``overlap``, ``null_total`` and ``mismatch`` (a stored count or fee sum that
    the transactions of its range don't give). All-time rows are left out."""
    rows = metric.filter(F.col("period") != "century")
    ranges = rows.filter(F.col("end_ns") > F.col("start_ns"))

    def finding(df: DataFrame, kind: str, total: str = "total", expected: str = "NULL") -> DataFrame:
        return df.selectExpr("name", "period", f"'{kind}' AS finding", "start_ns", "end_ns",
                             f"CAST({total} AS BIGINT) AS total", f"CAST({expected} AS BIGINT) AS expected")

    spans = _coverage(ranges)
    return (
        finding(rows.filter(F.col("end_ns") <= F.col("start_ns")), "empty_range")
        .unionByName(finding(spans.filter("cover = 0"), "gap", "NULL"))
        .unionByName(finding(spans.filter("cover = 2"), "overlap", "NULL"))
        .unionByName(finding(ranges.filter(F.col("total").isNull()), "null_total"))
        .unionByName(finding(_expected(ranges, txn).filter("NOT (total <=> expected)"), "mismatch",
                             expected="expected"))
    )


def _coverage(ranges: DataFrame) -> DataFrame:
    """Maximal spans of each series covered by no range (0), one (1) or more (2).
    The windows run over the bounds of one series, which grow with time only."""
    bounds = ranges.select(*SERIES, F.inline(F.array(
        F.struct(F.col("start_ns").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end_ns").alias("at"), F.lit(-1).alias("step")))))
    in_order = Window.partitionBy(*SERIES).orderBy("at")
    covered = bounds.groupBy(*SERIES, "at").agg(F.sum("step").alias("step")).withColumn(
        "cover", F.least(F.sum("step").over(in_order), F.lit(2)))
    turns = covered.withColumn("before", F.lag("cover").over(in_order)).filter("NOT (cover <=> before)")
    return turns.select(*SERIES, "cover", F.col("at").alias("start_ns"), F.lead("at").over(in_order).alias("end_ns")
                        ).filter("end_ns IS NOT NULL")


def _expected(ranges: DataFrame, txn: DataFrame) -> DataFrame:
    """Rows of the checked series with the total that the transactions give.

    A range's total is the difference of two running totals, so ranges of any
    length and number cost one pass: transactions are summed per hour (and per
    piece of an hour in which a range begins or ends), and those sums are added
    up within each day and over the days.
    """
    counts = {"new_transactions": None, **NEW_CATEGORY_SERIES}
    first, newest = txn.agg(F.min("consensus_timestamp"), F.max("consensus_timestamp")).first()
    checked = ranges.filter(F.col("name").isin(*counts, "network_fee") & (F.col("start_ns") <= F.lit(newest))
                            & (F.col("end_ns") > F.lit(first)))
    bounds = checked.select(F.explode(F.array("start_ns", "end_ns")).alias("at")).distinct()

    def floor(c: str, step: int) -> Column:
        return F.col(c) - F.pmod(F.col(c), F.lit(step))

    cuts = bounds.withColumn("hour", floor("at", HOUR_NS)).filter("at > hour").groupBy("hour").agg(
        F.collect_set("at").alias("cuts"))
    at = F.col("consensus_timestamp")
    passed = F.array_max(F.filter("cuts", lambda cut: cut <= at))
    values = [(F.lit(1) if types is None else F.col("type").isin(*types).cast("int")).alias(name)
              for name, types in counts.items()]
    values += [F.col("charged_tx_fee").cast("decimal(38,0)").alias("network_fee"),
               F.col("charged_tx_fee").isNotNull().cast("int").alias("fees")]
    names = [*counts, "network_fee", "fees"]
    sums = txn.withColumn("hour", floor("consensus_timestamp", HOUR_NS)).join(cuts, "hour", "left").select(
        F.coalesce(passed, "hour").alias("at"), *values).groupBy("at").agg(*[F.sum(n).alias(n) for n in names])

    # A bound's running total holds every piece that begins before it.
    points = sums.unionByName(bounds, allowMissingColumns=True).groupBy("at").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]
    ).withColumn("day", floor("at", DAY_NS))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("day").agg(*[F.sum(n).alias(n) for n in names]).select(
        "day", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in names])
    within = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    running = points.select("day", "at", *[F.coalesce(F.sum(n).over(within), F.lit(0)).alias(n) for n in names]).join(
        days, "day").select("at", F.struct(*[(F.col(n) + F.col(f"{n}_before")).alias(n) for n in names]).alias("sums"))
    low = running.select(F.col("at").alias("start_ns"), F.col("sums").alias("low"))
    high = running.select(F.col("at").alias("end_ns"), F.col("sums").alias("high"))

    def difference(name: str) -> Column:
        return F.col(f"high.{name}") - F.col(f"low.{name}")

    expected = F.when((F.col("name") == "network_fee") & (difference("fees") > 0), difference("network_fee"))
    for name in counts:
        expected = expected.when(F.col("name") == name, difference(name))
    return checked.join(low, "start_ns").join(high, "end_ns").withColumn("expected", expected)


def reload_range(
    metric: DataFrame, txn: DataFrame, period: str = "day", start: int = LEDGER_ACTIVITY_START_NS,
    end: int = DEFAULT_END_NS, names: Sequence[str] = TXN_BUCKET_SERIES,
) -> DataFrame:
    """The store with the transaction and fee series of ``[start, end)`` computed
    anew, so that late transactions count and outdated rows go. Incremental loads
    never return to a stored range. Rows that begin outside it stay."""
    check_period(period)
    unknown = set(names) - set(TXN_BUCKET_SERIES)
    if unknown:
        raise ValueError(f"cannot reload {', '.join(sorted(unknown))}")
    if any(bucket_start_value(int(at), period) != at for at in (start, end)):
        raise ValueError(f"start and end must be bounds of a {period}")
    outdated = (F.col("name").isin(*names) & (F.col("period") == period)
                & (F.col("start_ns") >= F.lit(int(start))) & (F.col("start_ns") < F.lit(int(end))))
    fresh = as_store_rows(period_transaction_metrics(txn, period, start, end).filter(F.col("name").isin(*names)),
                          None, period).filter(F.col("end_ns") > F.col("start_ns"))
    return metric.filter(~outdated).unionByName(fresh)


# Reference SQL (DuckDB) for the default arguments.
METRIC_STORE_AUDIT_SQL = """
WITH m AS (SELECT * FROM metric WHERE period <> 'century'),
r AS (SELECT * FROM m WHERE end_ns > start_ns),
b AS (SELECT DISTINCT name, period, unnest([start_ns, end_ns]) AS a FROM r),
seg AS (SELECT name, period, a, lead(a) OVER (PARTITION BY name, period ORDER BY a) AS z FROM b),
ev AS (SELECT name, period, a, sum(d) AS d FROM (
         SELECT name, period, start_ns AS a, 1 AS d FROM r UNION ALL SELECT name, period, end_ns, -1 FROM r)
       GROUP BY 1, 2, 3),
cov AS (SELECT seg.*, least(2, sum(ev.d) OVER (PARTITION BY name, period ORDER BY a)) AS c
        FROM seg JOIN ev USING (name, period, a)),
isl AS (SELECT *, row_number() OVER (PARTITION BY name, period ORDER BY a)
                - row_number() OVER (PARTITION BY name, period, c ORDER BY a) AS g FROM cov WHERE z IS NOT NULL),
span AS (SELECT name, period, c, min(a) AS a, max(z) AS z FROM isl WHERE c <> 1 GROUP BY name, period, c, g),
day AS (
  SELECT r.name, r.period, r.start_ns, r.end_ns, any_value(r.total) AS total,
         CASE r.name WHEN 'network_fee' THEN sum(t.charged_tx_fee) WHEN 'new_transactions' THEN count(t.type)
           WHEN 'new_crypto_transactions' THEN count(*) FILTER (WHERE type BETWEEN 10 AND 15 OR type IN (48, 49))
           WHEN 'new_hcs_transactions' THEN count(*) FILTER (WHERE type BETWEEN 24 AND 27)
           WHEN 'new_hfs_transactions' THEN count(*) FILTER (WHERE type BETWEEN 16 AND 19)
           WHEN 'new_hscs_transactions' THEN count(*) FILTER (WHERE type IN (7, 8, 9, 22, 50))
           WHEN 'new_hts_transactions' THEN count(*) FILTER (WHERE type IN (29, 53) OR type BETWEEN 31 AND 41
                                                             OR type BETWEEN 45 AND 47 OR type BETWEEN 57 AND 60)
           ELSE count(*) FILTER (WHERE type IN (20, 21, 23, 28, 42, 43, 44, 51, 52, 54, 55, 56, 65)) END AS expected
  FROM r LEFT JOIN txn t ON t.consensus_timestamp >= r.start_ns AND t.consensus_timestamp < r.end_ns
  WHERE r.name IN ('new_transactions', 'network_fee', 'new_crypto_transactions', 'new_hcs_transactions',
                   'new_hfs_transactions', 'new_hscs_transactions', 'new_hts_transactions', 'new_other_transactions')
    AND r.start_ns <= (SELECT max(consensus_timestamp) FROM txn)
    AND r.end_ns > (SELECT min(consensus_timestamp) FROM txn)
  GROUP BY 1, 2, 3, 4)
SELECT name, period, 'empty_range' AS finding, start_ns, end_ns, total, NULL::BIGINT AS expected
FROM m WHERE end_ns <= start_ns
UNION ALL SELECT name, period, CASE c WHEN 0 THEN 'gap' ELSE 'overlap' END, a, z, NULL, NULL FROM span
UNION ALL SELECT name, period, 'null_total', start_ns, end_ns, total, NULL FROM r WHERE total IS NULL
UNION ALL SELECT name, period, 'mismatch', start_ns, end_ns, total, CAST(expected AS BIGINT)
FROM day WHERE total IS DISTINCT FROM expected
"""
