"""Queries without reference SQL, checked against plain pandas computations
over the same tables."""

import random

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from frames import D1, H, frame
from ledgerlens.operators import indicators, nft, rankings
from ledgerlens.sources.ledger import Ledger

NOW = 1_767_225_600_000_000_000
DAY = 86_400_000_000_000


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def test_dashboard_agrees_with_trailing_indicators(spark):
    lg = Ledger(spark, data_dir("sf0.01"))
    dash = indicators.growth_dashboard(lg.txn, lg.contract_result, NOW).first().asDict()
    for days in (7, 30, 90, 365):
        trail = {r["indicator"]: r for r in indicators.trailing_window_indicators(
            lg.txn, lg.contract_result, days * DAY, NOW).collect()}
        for name in ("active_accounts", "active_developer_accounts", "active_contracts", "revenue"):
            assert dash[f"{name}_{days}d"] == trail[name]["total"]
            assert dash[f"{name}_{days}d_previous"] == trail[name]["previous_total"]
            prev, cur = trail[name]["previous_total"], trail[name]["total"]
            want = None if not prev else round((cur - prev) * 100.0 / prev, 2)
            assert dash[f"{name}_{days}d_growth"] == pytest.approx(want) if want is not None else \
                dash[f"{name}_{days}d_growth"] is None
    assert dash["active_retail_accounts_90d"] == dash["active_accounts_90d"] - dash["active_developer_accounts_90d"]


def test_erc721_ranking_matches_pandas(spark):
    folder = data_dir("sf0.1")
    ev = table(folder, "erc_token_transfer")
    lo = NOW - 720 * 3600 * 10**9
    ev = ev[(ev.contract_type == "ERC_721") & ev.transfer_type.isin(["transfer", "mint", "burn"])
            & (ev.consensus_timestamp >= lo) & (ev.consensus_timestamp <= NOW)]
    tx = ev.groupby(["token_id", "consensus_timestamp"]).payer_account_id.min().reset_index()
    ct = table(folder, "crypto_transfer")
    ct = ct[(ct.amount > 0) & (ct.entity_id > 1000)]
    value = ct.groupby("consensus_timestamp").amount.sum()
    tx["value"] = tx.consensus_timestamp.map(value).fillna(0)
    per = tx.groupby("token_id").agg(n=("value", "size"), volume=("value", "sum"))
    lg = Ledger(spark, folder)
    got = rankings.top_non_fungible_tokens_erc(lg.erc_token_transfer, lg.crypto_transfer, now=NOW).toPandas()
    assert len(got) == min(50, len(per))
    for r in got.itertuples():
        assert r.transaction_count == per.loc[r.token_id, "n"]
        assert float(r.volume_hbar) == pytest.approx(round(per.loc[r.token_id, "volume"] / 1e8, 2))
    scores = got.composite_score.astype(float).tolist()
    assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("per_part", [2, 1000])
def test_cohorts_match_a_plain_count(spark, monkeypatch, per_part):
    """Hourly periods; one account acts in nearly every hour, several act alike,
    and some actions fall on the very start of a period."""
    monkeypatch.setattr(nft, "_COHORTS_PER_PART", per_part)
    random.seed(7)
    acts = [(1, D1 + h * H + random.choice([0, 1, H - 1])) for h in range(60) if h % 9]
    acts += [(account, D1 + h * H + 5) for account in (2, 3, 4) for h in (1, 1, 30)]
    acts += [(random.randrange(5, 25), D1 + random.randrange(60) * H + random.choice([0, 0, 7])) for _ in range(150)]
    acts.append((None, D1 + 3 * H))
    links = spark.createDataFrame(
        [(a, 9, t) for a, t in acts], "account_id long, token_id long, created_timestamp long")
    tokens = spark.createDataFrame([(9, "NON_FUNGIBLE_UNIQUE")], "token_id long, type string")
    out = nft.active_nft_account_cohorts(frame(spark, "nft", []), frame(spark, "nft_history", []), links, tokens, "hour")

    members = {(a, t - t % H) for a, t in acts if a}
    want = {}
    for account, cohort in members:
        for bucket in {t - t % H for a, t in acts if a == account and t > cohort}:
            want[cohort, bucket] = want.get((cohort, bucket), 0) + 1
    assert {(r.cohort, r.start_ns): r.total for r in out.collect()} == want


def test_places_among_all_tokens_match_a_plain_sort(spark):
    random.seed(3)
    rows = [(i, float(random.randrange(6)), float(random.randrange(40))) for i in random.sample(range(1000), 200)]
    tokens = spark.createDataFrame(rows, "token_id long, cap double, volume double").repartition(5)
    chosen = random.sample(rows, 20)
    top = tokens.filter(tokens.token_id.isin([r[0] for r in chosen]))
    got = rankings._with_places(top, tokens, {"cap": "cap_rank", "volume": "volume_rank"}).collect()
    by_cap = [r[0] for r in sorted(rows, key=lambda r: (-r[1], r[0]))]
    by_volume = [r[0] for r in sorted(rows, key=lambda r: (-r[2], r[0]))]
    assert {(r.token_id, r.cap_rank, r.volume_rank) for r in got} == {
        (r[0], by_cap.index(r[0]) + 1, by_volume.index(r[0]) + 1) for r in chosen}
    assert rankings._with_places(top.limit(0), tokens, {"cap": "cap_rank"}).count() == 0
