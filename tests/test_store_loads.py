"""Metric store and incremental loads: idempotence, isolation of failing
metrics, resume equals backfill, and additivity across periods."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from frames import D, D1, D2, frame
from ledgerlens.functions.periods import bucket_start_value
from ledgerlens.plans import loads
from ledgerlens.plans.store import MetricStore, cursors, retention_cut, upsert
from ledgerlens.session import run_dir
from ledgerlens.sources.ledger import Ledger

NOW = 1_767_225_600_000_000_000


def as_set(df):
    return {tuple(r) for r in df.collect()}


def fresh_store(spark, folder):
    return MetricStore(spark, Ledger(spark, folder).path("metric"), run_dir(spark, "test-store"))


def test_upsert_replaces_adds_and_is_idempotent(spark):
    store = frame(spark, "metric", [
        {"name": "a", "period": "day", "start_ns": D1, "end_ns": D2, "total": 1},
        {"name": "a", "period": "day", "start_ns": D2, "end_ns": D2 + D, "total": 2},
    ])
    batch = frame(spark, "metric", [
        {"name": "a", "period": "day", "start_ns": D2, "end_ns": D2 + D, "total": 20},
        {"name": "a", "period": "hour", "start_ns": D2, "end_ns": D2 + D, "total": None},
    ])
    once = upsert(store, batch)
    assert as_set(once) == {("a", "day", D1, D2, 1), ("a", "day", D2, D2 + D, 20), ("a", "hour", D2, D2 + D, None)}
    assert as_set(upsert(once, batch)) == as_set(once)


def test_cursor_is_the_greatest_end(spark):
    store = frame(spark, "metric", [
        {"name": "a", "period": "day", "start_ns": D1, "end_ns": D2, "total": 1},
        {"name": "a", "period": "day", "start_ns": D2, "end_ns": D2 + D, "total": 2},
        {"name": "a", "period": "hour", "start_ns": D1, "end_ns": D1 + 1, "total": 2},
    ])
    assert as_set(cursors(store)) == {("a", "day", D2 + D), ("a", "hour", D1 + 1)}


@pytest.fixture(scope="module")
def small(spark):
    return data_dir("sf0.001")


def test_second_load_with_the_same_now_changes_nothing(spark, small):
    lg = Ledger(spark, small)
    s1, r1 = loads.load_metrics(lg, fresh_store(spark, small), "day", NOW)
    assert not r1.failed
    assert len(set(r1.loaded)) == len(loads.DAY_SET)
    s2, r2 = loads.load_metrics(lg, s1, "day", NOW)
    assert not r2.failed
    assert as_set(s2.read()) == as_set(s1.read())


def test_a_failing_metric_is_reported_and_the_rest_load(spark, small, monkeypatch):
    def broken(ctx, s, e):
        return ctx.ledger.token.select(F.col("no_such_column"))
    monkeypatch.setitem(loads._SINGLE, "nft_collections_created", broken)
    lg = Ledger(spark, small)
    store, report = loads.load_metrics(lg, fresh_store(spark, small), "hour", NOW,
                                       names=("nft_collections_created", "new_smart_contracts"))
    assert "nft_collections_created" in report.failed and report.loaded == ["new_smart_contracts"]
    names = {r[0] for r in store.read().filter(F.col("period") == "hour").select("name").distinct().collect()}
    assert "new_smart_contracts" in names and "nft_collections_created" not in names


def test_a_failing_job_is_reported_and_the_rest_load(spark, small, monkeypatch):
    def fails_when_run(ctx, s, e):
        return ctx.ledger.token.select(F.lit("nft_collections_created").alias("name"),
                                       F.col("created_timestamp").alias("start_ns"),
                                       F.raise_error(F.lit("made-up failure")).cast("long").alias("end_ns"),
                                       F.lit(1).cast("long").alias("total"))
    monkeypatch.setitem(loads._SINGLE, "nft_collections_created", fails_when_run)
    lg = Ledger(spark, small)
    store, report = loads.load_metrics(lg, fresh_store(spark, small), "hour", NOW,
                                       names=("nft_collections_created", "new_smart_contracts"))
    assert "nft_collections_created" in report.failed and report.loaded == ["new_smart_contracts"]


RESUMABLE = ("new_transactions", "network_fee", "hbar_total_released", "total_accounts", "total_smart_contracts",
             "new_category_transactions", "total_hfs_transactions")


def test_incremental_loads_equal_one_backfill(spark, small):
    lg = Ledger(spark, small)
    names = tuple(n for n in loads.DAY_SET if n in RESUMABLE or n.startswith("new_") and n.endswith("_transactions"))
    mid = 1_735_689_600_000_000_000  # 2025-01-01
    step, _ = loads.load_metrics(lg, fresh_store(spark, small), "day", mid, names=names)
    step, _ = loads.load_metrics(lg, step, "day", NOW, names=names)
    once, _ = loads.load_metrics(lg, fresh_store(spark, small), "day", NOW, names=names)

    def series(s):
        return as_set(s.read().filter((F.col("period") == "day") & F.col("name").isin(*names))
                      .select("name", "start_ns", "total"))
    assert series(step) == series(once)


def test_hours_add_up_to_days(spark, small):
    lg = Ledger(spark, small)
    store, _ = loads.load_metrics(lg, fresh_store(spark, small), "hour", NOW, names=("new_transactions",))
    hours = store.read().filter((F.col("name") == "new_transactions") & (F.col("period") == "hour"))
    by_day = {}
    for r in hours.collect():
        d = bucket_start_value(r["start_ns"], "day")
        by_day[d] = by_day.get(d, 0) + r["total"]
    txn = lg.txn.filter(F.col("consensus_timestamp") < bucket_start_value(NOW, "hour"))
    want = {r[0]: r[1] for r in txn.groupBy(F.expr(
        "consensus_timestamp - pmod(consensus_timestamp, 86400000000000)")).count().collect()}
    # The last stored hour ends where the next, still open, hour begins.
    assert sum(by_day.values()) <= sum(want.values())
    assert all(by_day[d] == want[d] for d in by_day if d + D < max(by_day))


def test_backfill_rolls_up_to_the_direct_supply_per_period(spark, small):
    from ledgerlens.operators import supply
    lg = Ledger(spark, small)
    store, report = loads.load_metrics_init(lg, fresh_store(spark, small), NOW)
    assert not report.failed
    for period in ("hour", "day", "week", "month", "quarter", "year"):
        end = bucket_start_value(NOW, period)
        direct = supply.hbar_total_released(lg.crypto_transfer, period, 0, end).filter(
            F.col("end_ns").isNotNull() & (F.col("end_ns") > F.col("start_ns")))
        stored = store.read().filter((F.col("name") == "hbar_total_released") & (F.col("period") == period)
                                     & (F.col("start_ns") >= 1_704_067_200_000_000_000))
        want = {tuple(r) for r in direct.filter(F.col("start_ns") >= 1_704_067_200_000_000_000).collect()}
        assert {(r["start_ns"], r["end_ns"], r["total"]) for r in stored.collect()} == want
        assert store.read().filter((F.col("period") == period) & (F.col("end_ns") > end)
                                   & F.col("name").isin("hbar_total_released", "hbar_market_cap")).count() == 0


def test_day_partitions_are_pruned_and_give_the_same_rows(spark, small):
    from ledgerlens.operators import transactions

    lg = Ledger(spark, small)
    folder = run_dir(spark, "test-partitioned")
    (lg.txn.withColumn("day", F.expr("CAST(date_from_unix_date(CAST(consensus_timestamp div 86400000000000 AS INT)) "
                                     "AS STRING)")).write.partitionBy("day").parquet(f"{folder}/txn.parquet"))
    parted = Ledger(spark, folder, day_partition="day")
    start, end = 1_735_689_600_000_000_000, 1_738_368_000_000_000_000
    a = transactions.period_transaction_metrics(parted.scan("txn", start, end), "day", start, end)
    b = transactions.period_transaction_metrics(lg.txn, "day", start, end)
    assert as_set(a) == as_set(b) and a.count() > 0
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = parted.scan("txn", start, end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2025-01-01" in plan
    assert parted.txn.count() == lg.txn.count()


def test_calendar_close_stores_the_last_complete_bucket(spark, small):
    lg = Ledger(spark, small)
    names = ("active_developer_accounts",)
    opened, _ = loads.load_metrics(lg, fresh_store(spark, small), "day", NOW, names=names)
    closed, _ = loads.load_metrics(lg, fresh_store(spark, small), "day", NOW, names=names, close="calendar")

    def rows_of(s):
        return as_set(s.read().filter((F.col("name") == names[0]) & (F.col("period") == "day")))
    extra = rows_of(closed) - rows_of(opened)
    assert len(extra) == 1
    (_, _, start, end, _), = extra
    assert end == start + D and end <= bucket_start_value(NOW, "day")


def test_resumed_totals_equal_full_totals_from_an_empty_store(spark, small):
    from ledgerlens.operators import transactions

    lg = Ledger(spark, small)
    empty = spark.createDataFrame([], "name string, period string, start_ns long, end_ns long, total long")
    first = lg.txn.agg(F.min("consensus_timestamp")).first()[0]
    start = bucket_start_value(first, "day")
    resumed = transactions.total_transactions_resumed(lg.txn, empty, "day", start, NOW)
    full = transactions.total_category_transactions(lg.txn, "day", start, NOW)
    pairs = [("total_transactions", "total_transactions_full"),
             ("total_crypto_transactions", "total_crypto_transactions_full")]
    for r_name, f_name in pairs:
        r = {x["start_ns"]: x["total"] for x in resumed.filter(F.col("name") == r_name).collect()}
        f = {x["start_ns"]: x["total"] for x in full.filter(F.col("name") == f_name).collect()}
        assert f and all(r[s] == t for s, t in f.items())  # full rows are the non-empty buckets


def test_reading_partitioned_tables_leaves_the_declared_schemas_alone(spark, small):
    from ledgerlens.sources.schemas import METRIC, TXN

    before = (TXN.fieldNames(), METRIC.fieldNames())
    Ledger(spark, small, day_partition="day").table("txn")
    Ledger(spark, small, day_partition="day").scan("txn", 0, NOW)
    assert (TXN.fieldNames(), METRIC.fieldNames()) == before


def test_beta_load_stores_the_current_nft_figures(spark, small):
    from ledgerlens.operators import nft

    lg = Ledger(spark, small)
    store = loads.load_metrics_beta(lg, fresh_store(spark, small), NOW)
    got = {r["name"]: (r["start_ns"], r["end_ns"], r["total"]) for r in store.read().filter(
        (F.col("period") == "century") & (F.col("end_ns") == NOW)).collect()}
    want = {
        "total_nfts": nft.current_total_nfts(lg.nft, NOW).first(),
        "nft_holders": nft.current_nft_holders(lg.nft, NOW).first(),
        "nft_market_cap": nft.current_nft_market_cap(lg.nft_history, lg.crypto_transfer, NOW).first(),
    }
    assert got == {k: (0, NOW, v["total"]) for k, v in want.items()}
    again = loads.load_metrics_beta(lg, store, NOW)
    assert as_set(again.read()) == as_set(store.read())


def test_minute_load_keeps_only_recent_minute_prices(spark, small):
    from ledgerlens.operators import supply
    from ledgerlens.sources.feeds import exchange_candles

    lg = Ledger(spark, small)
    # A "now" inside the candles' span, so some prices are recent and some expire.
    last_ms = exchange_candles(lg.feed_document).agg(F.max("open_time_ms")).first()[0]
    now = last_ms * 1_000_000 + 10 * 60 * 10**9
    store, report = loads.load_metrics_minute(lg, fresh_store(spark, small), now)
    assert not report.failed
    cut = retention_cut(now, 72)
    minute = store.read().filter((F.col("name") == "avg_usd_conversion") & (F.col("period") == "minute"))
    assert minute.count() > 0
    assert minute.filter(F.col("end_ns") < cut).count() == 0
    stored = lg.metric.filter((F.col("name") == "avg_usd_conversion") & (F.col("period") == "minute"))
    cursor = stored.agg(F.max("end_ns")).first()[0] or 0
    direct = supply.avg_usd_conversion(exchange_candles(lg.feed_document), "minute", cursor,
                                       bucket_start_value(now, "minute"))
    fresh = {(r["start_ns"], r["end_ns"]): r["total"] for r in direct.collect()
             if r["end_ns"] is not None and r["end_ns"] > r["start_ns"]}
    kept = {(r["start_ns"], r["end_ns"]): r["total"] for r in stored.collect()}
    kept.update(fresh)
    want = {(a, b, t) for (a, b), t in kept.items() if b >= cut}
    assert {(r["start_ns"], r["end_ns"], r["total"]) for r in minute.collect()} == want
    others = store.read().filter(~((F.col("name") == "avg_usd_conversion") & (F.col("period") == "minute")))
    assert as_set(others) == as_set(Ledger(spark, small).metric.filter(
        ~((F.col("name") == "avg_usd_conversion") & (F.col("period") == "minute"))))


def test_catalog_lists_every_stored_name(spark, small):
    from ledgerlens.plans import jobs

    lg = Ledger(spark, small)
    out = jobs.metric_catalog(spark, small).collect()
    names = {r["name"] for r in out}
    assert names == {r[0] for r in lg.metric.select("name").distinct().collect()}
    assert all(r["description"] for r in out if r["name"] in ("total_transactions", "network_fee"))
