"""The combined builders used by the loads equal the individual queries."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ledgerlens.operators import activity
from ledgerlens.sources.ledger import Ledger

WINDOWS = [("day", 0, 1_767_225_600_000_000_000),
           ("week", 1_717_243_200_123_456_789, 1_767_225_600_000_000_000),
           ("hour", 1_735_689_600_000_000_000, 1_738_368_000_000_000_000)]


def as_set(df):
    return {tuple(r) for r in df.collect()}


def named(df, name):
    return as_set(df.filter(F.col("name") == name).select("start_ns", "end_ns", "total"))


@pytest.fixture(scope="module")
def lg(spark):
    return Ledger(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("period,start,end", WINDOWS)
def test_activity_series(lg, period, start, end):
    now = 1_767_225_600_000_000_000
    both = activity.activity_metrics(lg.txn, lg.entity, lg.contract_result, period, start, end, now)
    single = {
        "active_developer_accounts": activity.active_developer_accounts(lg.txn, lg.entity, period, start, end),
        "active_retail_accounts": activity.active_retail_accounts(lg.txn, lg.entity, period, start, end),
        "active_smart_contracts": activity.active_smart_contracts(lg.contract_result, period, start, end),
        "active_accounts": activity.active_accounts(lg.txn, lg.entity, lg.contract_result, period, start, end, now),
        "active_ecdsa_accounts": activity.active_ecdsa_accounts(lg.txn, lg.entity, period, start, end),
        "active_ed25519_accounts": activity.active_ed25519_accounts(lg.txn, lg.entity, period, start, end),
    }
    for n, df in single.items():
        assert named(both, n) == as_set(df), n
