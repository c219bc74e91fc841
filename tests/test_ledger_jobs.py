"""Decoded logs and priced fees against plain versions in Python, and funding
chains of any length. All rows are made up for the tests."""

import random

import pytest
from frames import D, D1, H, MIN, frame, txn
from ledgerlens.operators import funding, revenue
from ledgerlens.plans.versions import replace_table
from ledgerlens.session import run_dir

ZERO = "0x" + "0" * 40


def word(value):
    return value.to_bytes(32)


def test_fees_take_the_price_of_their_moment(spark):
    own = random.Random(6)
    opened = [D1 // 10**6 + m * 60_000 for m in (0, 1, 2, 5, 300, 301)] + [D1 // 10**6 + 90_500]
    candles = [(f"v{v}", ms, own.randrange(1, 9) / 4) for ms in opened for v in range(own.randint(1, 3))]
    fees = [(D1 + own.randrange(0, D // 4), own.choice([7, 14]), own.choice([None, 0, 10**8, 3 * 10**8])) for _ in range(300)]
    fees += [(D1 + MIN, 14, 10**8), (D1 + MIN - 1, 14, 10**8), (D1 + 2 * D, 14, 10**8)]
    table = txn(spark, [{"consensus_timestamp": t, "type": k, "charged_tx_fee": f} for t, k, f in fees])
    got = {(str(r["day"]), r["type"]): tuple(r)[2:] for r in revenue.network_revenue_usd(
        table, spark.createDataFrame(candles, "source string, open_time_ms long, close_price double")).collect()}
    want = {}
    for t, kind, fee in fees:
        closed = [ms for _, ms, _ in candles if ms * 10**6 + MIN <= t]
        prices = [p for _, ms, p in candles if closed and ms == max(closed)]
        n, tiny, usd, unpriced = want.get((f"2024-01-0{1 + (t - D1) // D}", kind), (0, 0, 0.0, 0))
        fee = fee or 0
        want[f"2024-01-0{1 + (t - D1) // D}", kind] = (
            n + 1, tiny + fee, usd + (fee / 10**8 * sum(prices) / len(prices) if prices else 0), unpriced + (0 if prices else fee))
    assert {k: v[:2] + v[3:] for k, v in got.items()} == {k: v[:2] + v[3:] for k, v in want.items()}
    assert all(abs(got[k][2] - want[k][2]) < 1e-9 for k in want)
    empty = revenue.network_revenue_usd(table, spark.createDataFrame([], "source string, open_time_ms long, close_price double"))
    assert all(r["fee_usd"] == 0 and r["unpriced_tinybar"] == r["fee_tinybar"] for r in empty.collect())


def test_long_funding_chains_end_at_their_origin(spark):
    legs = [(D1 + i, 2000 + i, 2000 + i - 1, 5) for i in range(1, 41)]  # a chain of forty
    legs += [(D1 + H, 5001, 5002, 5), (D1 + H, 5002, 5001, 5), (D1 + H, 5003, 5001, 5)]  # two that fund each other
    legs += [(D1 + 2 * H, 2001, 7, 5), legs[0], (D1, 2005, 2005, 5), (D1, 2006, 9, -5), (D1, 900, 9, 5)]
    table = frame(spark, "crypto_transfer", [
        {"consensus_timestamp": t, "entity_id": e, "payer_account_id": p, "amount": a} for t, e, p, a in legs])
    root = run_dir(spark, "test")
    out = {r["account_id"]: r for r in funding.account_funding_origins(table, lambda df: replace_table(df, root)).collect()}
    assert [(out[2000 + i]["origin_id"], out[2000 + i]["depth"], out[2000 + i]["origin_accounts"]) for i in range(1, 41)] == [
        (2000, i, 40) for i in range(1, 41)]
    assert {(a, out[a]["origin_id"], out[a]["depth"]) for a in (5001, 5002, 5003)} == {(5001, 5002, 1), (5002, 5001, 1), (5003, 5001, 1)}
    assert len(out) == 43
