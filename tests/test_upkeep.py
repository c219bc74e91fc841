"""Upkeep of the metric store: audit, reloads, the schedule and kept folders."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duck
from frames import D, D1, D2, D3, D4, H, MIN, frame, txn
from ledgerlens.operators import nft_sales, rankings, token_accounts
from ledgerlens.operators.transactions import new_transactions
from ledgerlens.plans import jobs, schedule, upkeep
from ledgerlens.plans.store import MetricStore
from ledgerlens.plans.versions import read_newest, replace_table
from ledgerlens.session import run_dir
from ledgerlens.sources.ledger import Ledger
from ledgerlens.streaming import period_metrics as pm


def metric(spark, rows):
    return spark.createDataFrame([(n, "day", a, b, t) for n, a, b, t in rows],
                                 "name string, period string, start_ns long, end_ns long, total long")


def test_audit_names_each_kind_of_fault_once(spark):
    ledger = txn(spark, [{"consensus_timestamp": t, "charged_tx_fee": fee}
                         for t, fee in ((D1 + 5, 3), (D1 + H, None), (D2, 4), (D3 + 90 * MIN + 7, None))])
    rows = [
        ("new_transactions", D1, D2, 2), ("new_transactions", D2, D3, 5), ("new_transactions", D1, D1, 9),
        ("network_fee", D1, D1 + 6, 3), ("network_fee", D1 + 6, D2, None), ("network_fee", D3, D4, 0),
        ("other", D1, D3, 1), ("other", D1 + H, D2, None), ("other", D2, D4, 1), ("other", D4 + D, D4 + 2 * D, 1),
    ]
    got = {tuple(r)[:1] + tuple(r)[2:] for r in upkeep.audit(metric(spark, rows), ledger).collect()}
    assert got == {
        ("new_transactions", "mismatch", D2, D3, 5, 1), ("new_transactions", "empty_range", D1, D1, 9, None),
        ("network_fee", "null_total", D1 + 6, D2, None, None), ("network_fee", "gap", D2, D3, None, None),
        ("network_fee", "mismatch", D3, D4, 0, None),
        ("other", "overlap", D1 + H, D3, None, None), ("other", "null_total", D1 + H, D2, None, None),
        ("other", "gap", D4, D4 + D, None, None),
    }


def test_reload_replaces_only_its_range_and_is_repeatable(spark):
    ledger = txn(spark, [{"consensus_timestamp": t} for t in (D1, D2, D2 + 1, D3)])
    before = metric(spark, [("new_transactions", D1, D2, 7), ("new_transactions", D2, D2 + 5, 7),
                            ("new_transactions", D3, D4, 7), ("total_accounts", D2, D3, 7)])
    once = upkeep.reload_range(before, ledger, "day", D2, D3, ["new_transactions"])
    want = {("new_transactions", D1, D2, 7), ("new_transactions", D2, D3, 2), ("new_transactions", D3, D4, 7),
            ("total_accounts", D2, D3, 7)}
    assert {(r["name"], r["start_ns"], r["end_ns"], r["total"]) for r in once.collect()} == want
    twice = upkeep.reload_range(once, ledger, "day", D2, D3, ["new_transactions"])
    assert sorted(twice.collect()) == sorted(once.collect())
    with pytest.raises(ValueError):
        upkeep.reload_range(before, ledger, "day", D2 + 1, D3)


def test_schedule_times():
    assert schedule.due(["hour", "day", "week"], D1, D1 + 2 * H) == [(D1 + MIN, "hour"), (D1 + 2 * MIN, "day"),
                                                                     (D1 + H + MIN, "hour")]
    assert schedule.due(["week"], D1, D1 + 7 * D) == [(D1 + 6 * D + 2 * MIN, "week")]
    default = schedule.due(schedule.DEFAULT_JOBS, schedule.DEFAULT_FROM_NS, schedule.DEFAULT_TO_NS)
    assert [job for _, job in default].count("day") == 5 and {"quarter", "year"} <= {job for _, job in default}


def test_schedule_can_be_continued_from_the_kept_store(spark):
    ledger, root = Ledger(spark, data_dir("sf0.001")), run_dir(spark, "test-schedule")
    start, middle, end = schedule.DEFAULT_FROM_NS, schedule.DEFAULT_FROM_NS + D, schedule.DEFAULT_FROM_NS + 2 * D
    whole, _ = schedule.run_schedule(ledger, MetricStore(spark, ledger.path("metric"), f"{root}/a"), start, end, ["day", "beta"])
    for a, b in ((start, middle), (middle, end)):
        _, reports = schedule.run_schedule(ledger, MetricStore.open(spark, f"{root}/b", ledger.path("metric")), a, b,
                                           ["day", "beta"])
        assert all(not report.failed for report in reports)
    split = MetricStore.open(spark, f"{root}/b", ledger.path("metric"))
    assert split.path != ledger.path("metric")
    assert sorted(map(tuple, split.read().fillna(-1).collect())) == sorted(map(tuple, whole.read().fillna(-1).collect()))


def test_kept_folder_serves_later_runs(spark):
    spark.conf.set("spark.ledgerlens.home", run_dir(spark, "test-home"))
    try:
        folder = data_dir("sf0.001")
        jobs.load_hbar_total_supply(spark, folder)
        assert jobs.seeded_store(spark, folder).read().filter("name = 'hbar_total_supply'").count() == 7
        home = spark.conf.get("spark.ledgerlens.home")
        assert read_newest(spark, f"{home}/snapshots/x") is None
        for n in (1, 2):
            replace_table(spark.range(n), f"{home}/snapshots/x")
        assert read_newest(spark, f"{home}/snapshots/x").count() == 2
    finally:
        spark.conf.unset("spark.ledgerlens.home")


def test_days_roll_up_to_closed_months(spark):
    folder = data_dir("sf0.01")
    got = {(r["name"], r["start_ns"], r["end_ns"]): r["total"] for r in jobs.stream_metric_rollup(spark, folder).collect()}
    want = duck(folder).execute("""
        SELECT date_trunc('month', make_timestamp(consensus_timestamp // 1000)) AS m, count(*), sum(charged_tx_fee)
        FROM txn GROUP BY 1
        HAVING epoch_ns(m + INTERVAL 1 MONTH) <= (SELECT max(consensus_timestamp) FROM txn) - 30 * 86400000000000
        ORDER BY 1""").fetchall()
    counts = sorted((k[1], v) for k, v in got.items() if k[0] == "new_transactions")
    assert [v for _, v in counts] == [n for _, n, _ in want] and want
    assert [v for _, v in sorted((k[1], v) for k, v in got.items() if k[0] == "network_fee")] == [f for *_, f in want]
    with pytest.raises(ValueError):
        pm.stream_metric_rollup(spark, folder, None, "", "day")


def test_ownership_from_odd_move_lists(spark):
    """Made-up lists: quoted ids, odd elements, a repeated NFT, a burn."""
    lists = [
        (D1, 37, '[{"token_id": 5, "serial_number": "1", "receiver_account_id": 10}, "x", {"token_id": 5.5, "serial_number": 1}]'),
        (D2, 14, '[{"token_id": 5, "serial_number": 1, "receiver_account_id": 11},'
                 ' {"token_id": 5, "serial_number": 1, "receiver_account_id": 12}]'),
        (D3, 14, '[{"token_id": 5, "serial_number": 1, "receiver_account_id": null}]'),
        (D4, 14, '{"token_id": 5, "serial_number": 1, "receiver_account_id": 13}'),
    ]
    rows = txn(spark, [{"consensus_timestamp": t, "type": k, "nft_transfer": text} for t, k, text in lists])
    assert {tuple(r) for r in token_accounts.nft_ownership(rows).collect()} == {
        (5, 1, 10, D1, D1, D2), (5, 1, 12, D1, D2, D3)}


def test_collections_that_live_on_five_payers_are_left_out(spark):
    """Collection 1 has six equal payers; of collection 2, one payer makes all."""
    events = [{"consensus_timestamp": D1 + i, "token_id": 1 + i // 6, "contract_type": "ERC_721", "transfer_type": "transfer",
               "amount": Decimal(1), "payer_account_id": 2000 + (i if i < 6 else 0)} for i in range(12)]
    ranked = rankings.top_non_fungible_tokens_erc(
        frame(spark, "erc_token_transfer", events), frame(spark, "crypto_transfer", []), threshold=0.9, now=D2)
    assert [(r["token_id"], r["unique_payers"], float(r["top5_payer_share"])) for r in ranked.collect()] == [(1, 6, 0.8333)]


def test_period_range_ignores_sales_outside_it(spark):
    lg = Ledger(spark, data_dir("sf0.01"))
    start, end = nft_sales.DEFAULT_RANGE_START_NS + 5 * H, nft_sales.DEFAULT_END_NS - 3 * D

    def volumes(table):
        return nft_sales.nft_collection_sales_volume_by_period_range(
            table, lg.crypto_transfer, lg.token, period="week", start=start, end=end).collect()
    inside = (F.col("consensus_timestamp") >= start) & (F.col("consensus_timestamp") < end)
    assert volumes(lg.txn) == volumes(lg.txn.filter(inside))
    assert new_transactions(lg.txn.filter(inside)).count() > 0
