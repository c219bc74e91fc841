"""Hand-computed cases: each range mode, rounding rule and special rule, on
tiny tables built here (all rows made up for the tests)."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import D, D1, D2, D3, D4, H, MIN, frame, txn
from ledgerlens.constants import RELEASED_BEFORE_HISTORY
from ledgerlens.operators import activity, chosen, nft, nft_sales, populations, rankings, supply
from ledgerlens.operators import indicators, transactions
from ledgerlens.plans.store import expire, retention_cut


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_gaps_open_and_end_closing(spark):
    t = txn(spark, [{"consensus_timestamp": D1 + 1}, {"consensus_timestamp": D1 + 2},
                    {"consensus_timestamp": D3 + 5}])
    end = D4 + 12 * H
    per = chosen.transactions_per_period(t, [1001], "day", 0, end)
    assert sorted(rows(per, "start_ns", "end_ns", "total")) == [(D1, D3, 2), (D3, None, 1)]
    new = transactions.new_transactions(t, "day", 0, end)
    assert sorted(rows(new, "start_ns", "end_ns", "total")) == [(D1, D3, 2), (D3, end, 1)]


def test_clip_drops_the_leading_partial_bucket(spark):
    t = txn(spark, [{"consensus_timestamp": D1 + 18 * H, "type": 14}, {"consensus_timestamp": D2 + 6 * H, "type": 14}])
    start = D1 + 12 * H
    cat = transactions.new_category_transactions(t, "day", start, D4).filter(
        F.col("name") == "new_crypto_transactions")
    assert rows(cat, "start_ns", "total") == [(D2, 1)]
    assert sorted(rows(transactions.new_transactions(t, "day", start, D4), "start_ns")) == [(D1,), (D2,)]


def test_last_nanosecond_stays_in_its_day(spark):
    t = txn(spark, [{"consensus_timestamp": D2 - 1}])
    assert rows(transactions.new_transactions(t, "day", 0, D4), "start_ns") == [(D1,)]


def test_retail_depends_on_the_whole_window(spark):
    e = frame(spark, "entity", [{"id": 1001, "shard": 0, "realm": 0, "num": 1001, "type": "ACCOUNT"}])
    t = txn(spark, [{"consensus_timestamp": D1 + H, "type": 14}, {"consensus_timestamp": D2 + H, "type": 37}])
    assert rows(activity.active_retail_accounts(t, e, "day", D1, D2 - 1), "start_ns", "total") == [(D1, 1)]
    assert activity.active_retail_accounts(t, e, "day", D1, D3).count() == 0


def test_population_baseline_before_start(spark):
    ents = [{"id": i, "shard": 0, "realm": 0, "num": i, "type": "ACCOUNT", "created_timestamp": D1 + i}
            for i in range(3)]
    ents += [{"id": 10 + i, "shard": 0, "realm": 0, "num": 10 + i, "type": "ACCOUNT",
              "created_timestamp": D2 + i} for i in range(2)]
    e = frame(spark, "entity", ents)
    out = populations.total_accounts_by_key_type(e, "day", D2, D4).filter(F.col("name") == "total_accounts")
    assert rows(out, "start_ns", "end_ns", "total") == [(D2, None, 5)]


def test_resumed_total_starts_from_the_stored_base(spark):
    store = frame(spark, "metric", [{"name": "total_transactions", "period": "day", "start_ns": D1 - D,
                                     "end_ns": D1, "total": 10},
                                    {"name": "total_transactions", "period": "hour", "start_ns": D1 - H,
                                     "end_ns": D1, "total": 999}])
    t = txn(spark, [{"consensus_timestamp": D2 + 1}, {"consensus_timestamp": D2 + 2}])
    out = transactions.total_transactions_resumed(t, store, "day", D1, D4).filter(
        F.col("name") == "total_transactions")
    assert sorted(rows(out, "start_ns", "end_ns", "total")) == [(D1, D2, 10), (D2, D3, 12), (D3, D4, 12)]


def test_first_receipt_counts_each_address_once(spark):
    zero = "0x" + "0" * 40
    x, y = "0x" + "a" * 40, "0x" + "b" * 40

    def ev(t, r):
        return {"consensus_timestamp": t, "token_id": 1, "contract_type": "ERC_20", "transfer_type": "transfer",
                "sender_evm_address": zero, "receiver_evm_address": r, "amount": Decimal(1), "payer_account_id": 1}
    df = frame(spark, "erc_token_transfer", [ev(D1, x), ev(D2 + 1, x), ev(D2 + 2, y), ev(D2 + 3, zero),
                                             ev(D2 + 4, None)])
    out = populations.total_erc20_accounts(df, "day", D2, D4)
    assert rows(out, "start_ns", "total") == [(D2, 2)]


def test_released_supply_follows_treasury_flows(spark):
    ct = frame(spark, "crypto_transfer", [
        {"consensus_timestamp": D1 + 1, "entity_id": 2, "amount": -100, "payer_account_id": 2},
        {"consensus_timestamp": D1 + 1, "entity_id": 43, "amount": -50, "payer_account_id": 43},
        {"consensus_timestamp": D2 + 1, "entity_id": 750, "amount": 30, "payer_account_id": 5},
    ])
    out = supply.hbar_total_released(ct, "day", 0, D4)
    assert sorted(rows(out, "start_ns", "end_ns", "total")) == [
        (D1, D2, RELEASED_BEFORE_HISTORY + 100), (D2, D4, RELEASED_BEFORE_HISTORY + 70)]


def test_price_mean_rounds_half_away_from_zero(spark):
    candles = spark.createDataFrame(
        [("exch_alpha", D1 // 10**6, Decimal("0.05000")), ("exch_beta", D1 // 10**6, Decimal("0.05001"))],
        "source string, open_time_ms long, close_price decimal(20,8)")
    assert rows(supply.avg_usd_conversion(candles, "day", 0, D4), "total") == [(5001,)]


def test_market_cap_does_not_overflow(spark):
    store = frame(spark, "metric", [
        {"name": "avg_usd_conversion", "period": "day", "start_ns": D1, "end_ns": D2, "total": 25_000},
        {"name": "hbar_total_released", "period": "day", "start_ns": D1, "end_ns": D2, "total": 3_500_000_000_000_000_000},
        {"name": "hbar_total_released", "period": "day", "start_ns": D2, "end_ns": D3, "total": 1},
    ])
    assert rows(supply.hbar_market_cap(store, "day", 0, D4), "start_ns", "total") == [(D1, 875_000_000_000)]


def _sale(spark, moves, credits, result=22, tx_type=14):
    import json
    t = D2 + 5
    body = json.dumps([{"token_id": tok, "serial_number": s, "sender_account_id": 50, "receiver_account_id": 60,
                        "is_approval": False} for tok, s in moves])
    tx = txn(spark, [{"consensus_timestamp": t, "nft_transfer": body, "result": result, "type": tx_type,
                      "payer_account_id": 60}])
    ct = frame(spark, "crypto_transfer", [{"consensus_timestamp": t, "entity_id": e, "amount": a,
                                           "payer_account_id": 60} for e, a in credits]
               + [{"consensus_timestamp": t, "entity_id": 60, "amount": -sum(a for _, a in credits),
                   "payer_account_id": 60}])
    tok = frame(spark, "token", [
        {"token_id": 7001, "type": "NON_FUNGIBLE_UNIQUE", "name": "A", "symbol": "A", "total_supply": 0,
         "treasury_account_id": 70, "created_timestamp": D1},
        {"token_id": 7002, "type": "NON_FUNGIBLE_UNIQUE", "name": "B", "symbol": "B", "total_supply": 0,
         "treasury_account_id": 71, "created_timestamp": D1},
    ])
    hist = frame(spark, "nft_history", [
        {"token_id": tok_, "serial_number": s, "account_id": 50, "created_timestamp": D1, "deleted": False,
         "start_ns": D1 + 1, "end_ns": t} for tok_, s in moves])
    return t, tx, ct, tok, hist


def test_pro_rata_sales_volume(spark):
    t, tx, ct, tok, hist = _sale(spark, [(7001, 1), (7001, 2), (7002, 1)], [(50, 900), (70, 90), (98, 9)])
    x1 = nft_sales.nft_collection_sales_volume_total(tx, ct, tok, [7001, 7002, 9999], 0, D4)
    assert sorted(rows(x1, "token_id", "collection_name", "total")) == [(7001, "A", 606), (7002, "B", 303)]
    x4 = nft.nft_sales_volume(hist, ct, "day", 0, D4)
    assert rows(x4, "total") == [(2997,)]
    # The ranking's value leaves out only each collection's own treasury.
    values = rankings.nft_collection_sale_values(tx, ct, tok, 0, D4)
    assert sorted((r["token_id"], float(r["value"])) for r in values.collect()) == [(7001, 606.0), (7002, 333.0)]


def test_single_nft_sale_has_no_ranked_volume(spark):
    t, tx, ct, tok, _ = _sale(spark, [(7001, 1)], [(50, 900)])
    r4 = rankings.top_non_fungible_tokens_hts(tx, ct, tok, 72, 50, 1.0, now=t + H)
    assert rows(r4, "token_id", "volume_hbar") == [(7001, None)]
    r4b = rankings.top_non_fungible_tokens_hts(tx, ct, tok, 72, 50, 1.0, now=t + H, count_single_sales=True)
    assert rows(r4b, "volume_hbar") == [(Decimal("0.00"),)]


def test_holders_over_anchored_periods(spark):
    a0 = D1 + 6 * H
    hist = frame(spark, "nft_history", [{"token_id": 5, "serial_number": 1, "account_id": 100,
                                         "created_timestamp": a0, "deleted": False, "start_ns": a0,
                                         "end_ns": D2 + 6 * H}])
    cur = frame(spark, "nft", [{"token_id": 5, "serial_number": 1, "account_id": 200, "created_timestamp": a0,
                                "deleted": False, "start_ns": D2 + 6 * H}])
    end = D3 + 12 * H
    out = nft.nft_holders_per_period(cur, hist, 5, "day", 0, end)
    assert sorted(rows(out, "start_ns", "end_ns", "total")) == [
        (a0, a0 + D, 1), (a0 + D, a0 + 2 * D, 1), (a0 + 2 * D, end, 1)]


def test_cohort_triangle(spark):
    noon = 12 * H
    hist = frame(spark, "nft_history", [{"token_id": 5, "serial_number": 1, "account_id": 100,
                                         "created_timestamp": D1 + noon, "deleted": False,
                                         "start_ns": D1 + noon, "end_ns": D2 + noon}])
    cur = frame(spark, "nft", [{"token_id": 5, "serial_number": 1, "account_id": 200,
                                "created_timestamp": D1 + noon, "deleted": False, "start_ns": D2 + noon}])
    ta = frame(spark, "token_account", [])
    tok = frame(spark, "token", [])
    out = nft.active_nft_account_cohorts(cur, hist, ta, tok, "day", 0, D4)
    assert sorted(rows(out, "cohort", "start_ns", "total")) == [(D1, D1, 1), (D1, D2, 1), (D2, D2, 2)]


def test_ranking_weights_on_hand_computed_counts(spark):
    zero = "0x" + "0" * 40
    # token: list of (timestamp offset, receiver number); transactions are
    # distinct timestamps, receivers distinct addresses.
    spec = {1: [(i, 0) for i in range(10)],
            2: [(i, i % 5) for i in range(6)],
            3: [(0, 0), (1, 1), (1, 2), (2, None)]}
    evs = []
    for token, events in spec.items():
        for off, recv in events:
            evs.append({"consensus_timestamp": D1 + token * 1000 + off, "token_id": token,
                        "contract_type": "ERC_20", "transfer_type": "transfer" if recv is not None else "mint",
                        "sender_evm_address": zero,
                        "receiver_evm_address": f"0x{token:020x}{recv:020x}" if recv is not None else zero,
                        "amount": Decimal(1), "payer_account_id": 1})
    # Token 3 then has 3 transactions; drop its zero-address mint to get 2.
    evs = [e for e in evs if not (e["token_id"] == 3 and e["receiver_evm_address"] == zero)]
    out = rankings.top_fungible_tokens_erc(frame(spark, "erc_token_transfer", evs), 24, 50, now=D2)
    got = rows(out, "rank", "token_id", "composite_score")
    assert got == [(1, 2, Decimal("0.7000")), (2, 1, Decimal("0.6000")), (3, 3, Decimal("0.2000"))]
    assert rankings.top_fungible_tokens_erc(frame(spark, "erc_token_transfer", evs), 24, None, now=D2).count() == 0


def test_stale_input_refuses_the_snapshot(spark):
    newest = D2
    t = txn(spark, [{"consensus_timestamp": newest}])
    with pytest.raises(Exception, match="stale"):
        indicators.transactions_last_24hrs(t, now=newest + 2 * MIN).collect()
    with pytest.raises(Exception, match="stale"):
        indicators.contract_transactions_last_24hrs(t, now=newest + 2 * MIN).collect()
    fresh = indicators.transactions_last_24hrs(t, now=newest + MIN // 2).collect()
    assert fresh[0]["count"] == 0  # the newest row lies after the window's end


def test_retention_keeps_the_range_ending_at_the_cut(spark):
    now = D3 + 30 * 1_000_000_000
    cut = retention_cut(now, 72)
    store = frame(spark, "metric", [
        {"name": "avg_usd_conversion", "period": "minute", "start_ns": cut - MIN, "end_ns": cut, "total": 1},
        {"name": "avg_usd_conversion", "period": "minute", "start_ns": cut - 2 * MIN, "end_ns": cut - MIN, "total": 2},
        {"name": "avg_usd_conversion", "period": "hour", "start_ns": cut - 2 * H, "end_ns": cut - H, "total": 3},
    ])
    kept = expire(store, "avg_usd_conversion", "minute", cut)
    assert sorted(rows(kept, "total")) == [(1,), (3,)]


def test_active_accounts_sum_skips_buckets_without_any_count(spark):
    e = frame(spark, "entity", [{"id": 1001, "shard": 0, "realm": 0, "num": 1001, "type": "ACCOUNT"}])
    # Day 1: a developer transaction; day 2: only a plain transfer by the
    # same (developer) payer, so neither count has a row for day 2.
    t = txn(spark, [{"consensus_timestamp": D1 + H, "type": 8}, {"consensus_timestamp": D2 + H, "type": 14}])
    cr = frame(spark, "contract_result", [])
    out = activity.active_accounts(t, e, cr, "day", 0, D4, now=D4)
    assert rows(out, "start_ns", "end_ns", "total") == [(D1, D2, 1)]


def test_retail_scope_per_bucket(spark):
    e = frame(spark, "entity", [{"id": 1001, "shard": 0, "realm": 0, "num": 1001, "type": "ACCOUNT"}])
    t = txn(spark, [{"consensus_timestamp": D1 + H, "type": 14}, {"consensus_timestamp": D2 + H, "type": 37}])
    out = activity.active_retail_accounts(t, e, "day", D1, D3, scope="bucket")
    assert rows(out, "start_ns", "total") == [(D1, 1)]


def test_market_cap_carries_supply_forward(spark):
    store = frame(spark, "metric", [
        {"name": "avg_usd_conversion", "period": "day", "start_ns": D2, "end_ns": D3, "total": 10},
        {"name": "avg_usd_conversion", "period": "day", "start_ns": D3, "end_ns": D4, "total": 20},
        {"name": "hbar_total_released", "period": "day", "start_ns": D1, "end_ns": D3, "total": 10**11},
    ])
    assert supply.hbar_market_cap(store, "day", 0, D4).count() == 0
    out = supply.hbar_market_cap(store, "day", 0, D4, align="asof")
    assert rows(out, "start_ns", "end_ns", "total") == [(D2, D3, 10), (D3, D4, 20)]


def test_anchored_bucket_index_twins_agree(spark):
    from ledgerlens.operators.nft import _bucket_index_sql, _bucket_index_value

    anchor = 1_706_659_200_000_000_000 + 6 * H + 123_000  # 2024-01-31 06:00 and a bit
    ts = [anchor, anchor + 1, anchor + 29 * D, anchor + 30 * D, anchor + 60 * D, anchor + 400 * D - 1]
    for period in ("hour", "day", "week", "month", "quarter", "year"):
        df = spark.createDataFrame([(t,) for t in ts], "t long")
        got = [r[0] for r in df.select(F.expr(_bucket_index_sql("t", anchor, period))).collect()]
        assert got == [_bucket_index_value(t, anchor, period) for t in ts], period


def test_minute_active_accounts_get_one_minute_ranges(spark):
    e = frame(spark, "entity", [{"id": 1001, "shard": 0, "realm": 0, "num": 1001, "type": "ACCOUNT"}])
    t = txn(spark, [{"consensus_timestamp": D1 + 5, "type": 8}])
    out = activity.active_accounts(t, e, frame(spark, "contract_result", []), "minute", 0, D4, now=D4)
    assert rows(out, "start_ns", "end_ns", "total") == [(D1, D1 + MIN, 1)]


def test_native_token_ranking_eligibility_and_scores(spark):
    now = D3 + 30 * MIN
    hour = D3  # the window is the 24 hours before the current hour
    tok = frame(spark, "token", [
        {"token_id": 1, "type": "FUNGIBLE_COMMON", "name": "A", "symbol": "A", "decimals": 0, "total_supply": 1000,
         "treasury_account_id": 9, "created_timestamp": D1},
        {"token_id": 2, "type": "FUNGIBLE_COMMON", "name": "B", "symbol": "B", "decimals": 1, "total_supply": 10,
         "treasury_account_id": 9, "created_timestamp": D1},
        {"token_id": 3, "type": "NON_FUNGIBLE_UNIQUE", "name": "C", "symbol": "C", "decimals": 0,
         "total_supply": 5, "treasury_account_id": 9, "created_timestamp": D1},
        {"token_id": 4, "type": "FUNGIBLE_COMMON", "name": "D", "symbol": "D", "decimals": None, "total_supply": 0,
         "treasury_account_id": 9, "created_timestamp": D1},
        {"token_id": 5, "type": "FUNGIBLE_COMMON", "name": "E", "symbol": "E", "decimals": None,
         "total_supply": 100, "treasury_account_id": 9, "created_timestamp": D1},
    ])
    spot = spark.createDataFrame([
        (1, "s1", Decimal(2), Decimal(20), Decimal(5000), hour - H),
        (1, "s2", Decimal(3), Decimal(30), None, hour - 1),          # no liquidity: not chosen
        (2, "s1", Decimal(1), Decimal(10), Decimal(500), hour - H),  # below the liquidity floor
        (3, "s1", Decimal(1), Decimal(10), Decimal(9000), hour - H),  # not fungible
        (4, "s1", Decimal(1), Decimal(10), Decimal(9000), hour - H),  # no supply
        (5, "s1", Decimal(1), Decimal(10), Decimal(2000), hour - H),
    ], "token_id long, source string, price_usd decimal(20,8), price_hbar decimal(20,8), "
       "liquidity_hbar decimal(38,8), consensus_timestamp long")
    candle = "token_id long, source string, period string, start_ns long, end_ns long, " \
             "open_usd decimal(20,8), close_usd decimal(20,8), volume_usd decimal(38,8)"
    candles = spark.createDataFrame([
        (1, "s1", "hour", hour - 2 * H, hour - H, Decimal(2), Decimal(2), Decimal(100)),
        (1, "s2", "hour", hour - H, hour, Decimal(5), Decimal(3), Decimal(50)),   # volume from all sources
        (1, "s1", "hour", hour, hour + H, Decimal(1), Decimal(9), Decimal(999)),  # the current hour: out
        (2, "s1", "hour", hour - H, hour, Decimal(1), Decimal(1), Decimal(500)),
        (5, "s1", "hour", hour - H, hour, Decimal(1), Decimal("1.1"), Decimal(50)),
    ], candle)
    tt = frame(spark, "token_transfer", [
        {"consensus_timestamp": hour - 3 * H + i, "token_id": 1, "account_id": 100 + i % 2, "amount": 1,
         "payer_account_id": 1, "is_approval": False} for i in range(3)] + [
        {"consensus_timestamp": hour - 3 * H + 9, "token_id": 5, "account_id": 100, "amount": 1,
         "payer_account_id": 1, "is_approval": False}])
    out = rankings.top_fungible_tokens_hts(tok, tt, spot, candles, 24, 50, 1000.0, now)
    got = rows(out, "rank", "token_id", "market_cap_usd", "volume_24h_usd", "liquidity_usd", "transactions",
               "accounts", "market_cap_rank", "composite_score", "price_change_pct")
    assert got == [
        (1, 1, 2000.0, 150.0, 500.0, 3, 2, 1, Decimal("1.0000"), 0.0),
        (2, 5, 100.0, 50.0, 200.0, 1, 1, 2, Decimal("0.0000"), 10.0),
    ]
    bounds = rows(out, "bound_min_ln_mcap", "bound_max_ln_mcap", "bound_min_ln_vol", "bound_max_ln_vol",
                  "bound_min_ln_tx", "bound_max_ln_tx")
    assert bounds == [pytest.approx([math.log(1 + x) for x in (100, 2000, 50, 150, 1, 3)])] * 2


def test_price_lookback_keeps_only_the_latest_candles(spark):
    candles = spark.createDataFrame(
        [("exch_alpha", (D2 - 200 * MIN) // 10**6, Decimal("0.1")), ("exch_alpha", (D2 - 5 * MIN) // 10**6,
                                                                       Decimal("0.3"))],
        "source string, open_time_ms long, close_price decimal(20,8)")
    assert rows(supply.avg_usd_conversion(candles, "day", 0, D2), "total") == [(20000,)]
    assert rows(supply.avg_usd_conversion(candles, "day", 0, D2, lookback_minutes=100), "total") == [(30000,)]
