"""Stored summaries: extended tables equal those of one run, loads from them equal
loads from the ledger, and day tables are rewritten only where rows changed."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from frames import D, D1, H, frame, txn
from ledgerlens.operators import activity, trends
from ledgerlens.plans import day_tables, loads
from ledgerlens.plans.store import MetricStore
from ledgerlens.plans.summaries import Summaries
from ledgerlens.session import run_dir
from ledgerlens.sources.ledger import Ledger

END = 1_767_225_600_000_000_000


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def ledger(spark):
    return Ledger(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def kept(spark, ledger):
    """Summaries made by two runs, the second of which ends where a load would."""
    tables = Summaries.open(spark, run_dir(spark, "test"))
    for upto in (END - 200 * D - 5, END - 31 * D):
        tables.extend(ledger, upto)
    return tables


def test_extended_tables_equal_those_of_one_run(spark, ledger, kept):
    once = Summaries.open(spark, run_dir(spark, "test"))
    once.extend(ledger, END - 31 * D)
    for a, b in ((once.hours, kept.hours), (once.members, kept.members), (once.arrivals, kept.arrivals)):
        assert rows(a.read()) == rows(b.read())
        assert a.covered == b.covered == END - 31 * D


def test_a_further_run_reads_new_events_only(spark, ledger, kept, monkeypatch):
    read = []
    scan = Ledger.scan
    monkeypatch.setattr(Ledger, "scan", lambda self, name, start=None, end=None: read.append((name, start, end)) or scan(self, name, start, end))
    kept.extend(ledger, END - 31 * D)
    assert not read
    other = Summaries.open(spark, run_dir(spark, "test"))
    other.extend_hours(ledger, END - 31 * D)
    read.clear()
    other.extend_hours(ledger, END - 30 * D)
    assert {(s, e) for _, s, e in read} == {(END - 31 * D + 1, END - 30 * D)}


@pytest.mark.parametrize("period", ["day", "month"])
def test_loads_from_summaries_equal_loads_from_the_ledger(spark, ledger, kept, period):
    now = END - 31 * D + 7 * H
    store = MetricStore(spark, ledger.path("metric"), run_dir(spark, "test"))
    plain, report = loads.load_metrics(ledger, store, period, now)
    summed, other = loads.load_metrics(ledger, store, period, now, summaries=kept)
    assert not report.failed and not other.failed
    assert rows(summed.read()) == rows(plain.read())


def test_many_segments_are_merged(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.plans.segments.MOST", 3)
    table = Summaries.open(spark, run_dir(spark, "test")).members
    for day in range(6):
        table.extend(D1 + day * D, lambda after, upto: spark.createDataFrame(
            [(D1, False, 7, True, upto == D1 + 4 * D)], table.schema))
    assert len(table._chain()[0]) < 5
    assert rows(table.read()) == [(D1, False, 7, True, True)]


def test_trends_match_brute_force(spark):
    own = random.Random(4)
    facts = {(m, own.randrange(60)) for m in range(12) for _ in range(own.randrange(1, 9))}
    table = txn(spark, [{"consensus_timestamp": D1 + d * D + m, "payer_account_id": m, "type": 8 if m % 3 else 14,
                         "result": 10 if m == 5 else 22} for m, d in facts for _ in range(2)])
    calls = frame(spark, "contract_result", [])
    windows = (1, 3, 10, 40)
    got = {(r["name"], r["day"], r["window_days"]): tuple(r)[3:] for r in trends.activity_trends(
        activity.active_members(table, calls), D1 + 70 * D + H, windows).collect()}
    want = {}
    for name, keep in (("active_accounts", lambda m: m != 5), ("active_developer_accounts", lambda m: m != 5 and m % 3)):
        acts = [(m, d) for m, d in facts if keep(m)]
        for day in range(min(d for _, d in acts), 70):
            for w in windows:
                now = {m for m, d in acts if day - w < d <= day}
                before = {m for m, d in acts if day - 2 * w < d <= day - w}
                ever = {m for m, d in acts if d <= day - w}
                want[name, date(2024, 1, 1) + timedelta(day), w] = (
                    len(now), len(now - ever), len(now & before), len((now & ever) - before), len(before - now))
    assert got == want


def test_only_changed_days_are_rewritten(spark, tmp_path):
    def write(folder, extra):
        facts = [{"consensus_timestamp": D1 + d * D + n} for d in range(3) for n in range(4)] + extra
        txn(spark, facts).write.parquet(f"{tmp_path}/{folder}/txn.parquet")
        return Ledger(spark, f"{tmp_path}/{folder}")

    root, names = f"{tmp_path}/days", ("txn",)
    first = {r["day"]: r for r in day_tables.store_by_day(write("a", []), root, names).collect()}
    again = {r["day"]: r for r in day_tables.store_by_day(write("b", []), root, names).collect()}
    assert first == again and len(first) == 3
    # A late row, a repeated one and the last nanosecond of the first day.
    late = [{"consensus_timestamp": D1 + D - 1}] * 2
    last = {r["day"]: r for r in day_tables.store_by_day(write("c", late), root, names).collect()}
    assert [last[d]["version"] == first[d]["version"] for d in sorted(first)] == [False, True, True]
    assert (last[date(2024, 1, 1)]["row_count"], last[date(2024, 1, 1)]["repeated_rows"]) == (6, 1)
    part = day_tables.read_days(spark, root, "txn", D1 + D - 1, D1 + D + 2)
    assert rows(part.select("consensus_timestamp")) == [(D1 + D - 1,), (D1 + D - 1,), (D1 + D,), (D1 + D + 1,)]
    assert {f.split("day=")[1][:10] for f in part.inputFiles()} == {"2024-01-01", "2024-01-02"}
    assert day_tables.read_days(spark, root, "txn", 0, 5).count() == 0


def test_a_stored_table_equals_its_source(spark, ledger):
    root = run_dir(spark, "test")
    day_tables.store_by_day(ledger, root, ("contract_log",))
    stored = day_tables.read_days(spark, root, "contract_log", 0, END)
    source = ledger.table("contract_log").filter(F.col("consensus_timestamp") < END)
    assert stored.schema == source.schema or [f.dataType for f in stored.schema] == [f.dataType for f in source.schema]
    assert stored.exceptAll(source).isEmpty() and source.exceptAll(stored).isEmpty()
