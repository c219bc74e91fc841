"""Streams equal batch on closed windows, and a restart from the checkpoint
neither loses nor double counts."""

from pyspark.sql import functions as F

from compare import data_dir
from ledgerlens.functions.periods import FIXED_NS
from ledgerlens.operators import activity, transactions
from ledgerlens.plans.store import MetricStore
from ledgerlens.session import run_dir
from ledgerlens.sources.ledger import Ledger
from ledgerlens.streaming import period_metrics as pm

DELAY = 30 * FIXED_NS["day"]


def _closed(lg, period):
    newest = lg.txn.agg(F.max("consensus_timestamp")).first()[0]
    return newest - DELAY


def _named(df, name):
    return {(r["start_ns"], r["total"]) for r in df.filter(F.col("name") == name).collect()}


def test_stream_active_accounts_are_exact_distinct_counts(spark):
    folder = data_dir("sf0.001")
    lg = Ledger(spark, folder)
    work = run_dir(spark, "test-stream-active")
    spark.createDataFrame([], "name string, period string, start_ns long, end_ns long, total long") \
        .write.parquet(f"{work}/none")
    empty = MetricStore(spark, f"{work}/none", f"{work}/store")
    out = pm.stream_active_accounts(spark, lg.path("txn"), lg.path("contract_result"), lg.entity, empty, work,
                                    "day", DELAY).rows
    closed = _closed(lg, "day")
    step = FIXED_NS["day"]

    def batch(df):
        return {(r["start_ns"], r["total"]) for r in df.collect() if r["start_ns"] + step <= closed}
    assert _named(out, "active_developer_accounts") == batch(activity.active_developer_accounts(lg.txn, lg.entity))
    assert _named(out, "active_ecdsa_accounts") == batch(activity.active_ecdsa_accounts(lg.txn, lg.entity))
    assert _named(out, "active_smart_contracts") == batch(activity.active_smart_contracts(lg.contract_result))


def test_stream_running_totals_carry_the_stored_base(spark):
    folder = data_dir("sf0.001")
    lg = Ledger(spark, folder)
    work = run_dir(spark, "test-stream-running")
    store = MetricStore(spark, lg.path("metric"), f"{work}/store")
    out = pm.stream_running_totals(spark, lg.path("txn"), store, work, "day", DELAY).rows.filter(
        (F.col("name") == "total_transactions") & (F.col("period") == "day"))
    rows = sorted((r["start_ns"], r["total"]) for r in out.collect()
                  if r["start_ns"] >= 1_704_067_200_000_000_000)
    first = rows[0][0]
    base = (lg.metric.filter((F.col("name") == "total_transactions") & (F.col("period") == "day")
                             & (F.col("end_ns") <= first))
            .orderBy(F.col("end_ns").desc()).first()["total"])
    counts = {r[0]: r[1] for r in lg.txn.groupBy(F.expr(
        "consensus_timestamp - pmod(consensus_timestamp, 86400000000000)")).count().collect()}
    running = base
    for start, total in rows:
        running += counts.get(start, 0)
        assert total == running
    assert all(b[0] - a[0] == FIXED_NS["day"] for a, b in zip(rows, rows[1:]))


def test_running_totals_chain_across_many_batches(spark):
    folder = data_dir("sf0.001")
    lg = Ledger(spark, folder)
    work = run_dir(spark, "test-stream-batches")
    # The same rows as time-ordered files, one per quarter, written in time
    # order (the stream takes older files first) and read one per trigger.
    import time
    q = F.expr("consensus_timestamp - pmod(consensus_timestamp, 7776000000000000)")
    quarters = sorted(r[0] for r in lg.txn.select(q.alias("q")).distinct().collect())
    for b in quarters:
        lg.txn.filter(q == b).coalesce(1).write.mode("append").parquet(f"{work}/src")
        time.sleep(1.1)
    assert len(quarters) > 3
    store = MetricStore(spark, lg.path("metric"), f"{work}/store")
    delay = 2 * FIXED_NS["day"]
    out = pm.stream_running_totals(spark, f"{work}/src", store, work, "day", delay, max_files=1).rows.filter(
        (F.col("name") == "total_transactions") & (F.col("period") == "day")
        & (F.col("start_ns") >= 1_704_067_200_000_000_000))
    rows = sorted((r["start_ns"], r["total"]) for r in out.collect())
    assert len(rows) > 300
    assert all(b[0] - a[0] == FIXED_NS["day"] for a, b in zip(rows, rows[1:]))
    base = (lg.metric.filter((F.col("name") == "total_transactions") & (F.col("period") == "day")
                             & (F.col("end_ns") <= rows[0][0]))
            .orderBy(F.col("end_ns").desc()).first()["total"])
    counts = {r[0]: r[1] for r in lg.txn.groupBy(F.expr(
        "consensus_timestamp - pmod(consensus_timestamp, 86400000000000)")).count().collect()}
    running = base
    for start, total in rows:
        running += counts.get(start, 0)
        assert total == running, start


def _quarter_files(spark, lg, table, target):
    import time
    q = F.expr("consensus_timestamp - pmod(consensus_timestamp, 7776000000000000)")
    df = lg.table(table)
    for b in sorted(r[0] for r in df.select(q.alias("q")).distinct().collect()):
        df.filter(q == b).coalesce(1).write.mode("append").parquet(target)
        time.sleep(1.1)


def test_period_and_active_streams_across_many_batches(spark):
    lg = Ledger(spark, data_dir("sf0.001"))
    work = run_dir(spark, "test-stream-many")
    _quarter_files(spark, lg, "txn", f"{work}/txn")
    _quarter_files(spark, lg, "contract_result", f"{work}/cr")
    spark.createDataFrame([], "name string, period string, start_ns long, end_ns long, total long") \
        .write.parquet(f"{work}/none")
    empty = MetricStore(spark, f"{work}/none", f"{work}/store")
    delay = 2 * FIXED_NS["day"]
    periodic = pm.stream_period_metrics(spark, f"{work}/txn", empty, f"{work}/p", "day", delay, max_files=1).rows
    active = pm.stream_active_accounts(spark, f"{work}/txn", f"{work}/cr", lg.entity, empty, f"{work}/a", "day",
                                       delay, max_files=1).rows
    newest = lg.txn.agg(F.max("consensus_timestamp")).first()[0]
    step = FIXED_NS["day"]

    def batch(df):
        return {(r["start_ns"], r["total"]) for r in df.collect() if r["start_ns"] + step <= newest - delay}
    assert _named(periodic, "new_transactions") == batch(transactions.new_transactions(lg.txn, "day"))
    assert _named(active, "active_developer_accounts") == batch(
        activity.active_developer_accounts(lg.txn, lg.entity))
    assert _named(active, "active_smart_contracts") == batch(activity.active_smart_contracts(lg.contract_result))


def test_late_files_correct_closed_windows_and_batch_size_changes_nothing(spark):
    """Files in reverse order of time: nearly every row comes after its window
    was closed by the first file."""
    import time

    lg = Ledger(spark, data_dir("sf0.001"))
    work = run_dir(spark, "test-stream-late")
    part = F.expr("consensus_timestamp div 15552000000000000")
    for b in sorted((r[0] for r in lg.txn.select(part.alias("p")).distinct().collect()), reverse=True):
        lg.txn.filter(part == b).coalesce(1).write.mode("append").parquet(f"{work}/txn")
        time.sleep(1.1)
    store = MetricStore(spark, lg.path("metric"), f"{work}/store")
    for stream in (pm.stream_period_metrics, pm.stream_running_totals):
        one = stream(spark, lg.path("txn"), store, f"{work}/{stream.__name__}-one", "hour", DELAY)
        many = stream(spark, f"{work}/txn", store, f"{work}/{stream.__name__}-many", "hour", DELAY, max_files=1)
        rows = {(r["name"], r["start_ns"]): r["total"] for r in one.rows.collect()}
        assert len(rows) == one.rows.count() > 0
        assert {(r["name"], r["start_ns"]): r["total"] for r in many.rows.collect()} == rows
        stored = many.store.read().filter(F.col("period") == "hour")
        kept = {(r["name"], r["start_ns"]): r["total"] for r in stored.collect()}
        assert all(kept[key] == total for key, total in rows.items())
