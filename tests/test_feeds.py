"""Feed documents: shapes, bad documents, overlapping documents, CSV round trip.
All bodies are made up for the tests, including the broken ones."""

from datetime import datetime

from ledgerlens.sources import feeds
from ledgerlens.sources.nft_legs import nft_transfer_legs

from frames import frame

T0 = 1704067200000  # ms


def docs(spark, items):
    return frame(spark, "feed_document", [{"source": s, "fetched_at": datetime(2024, 1, 1, 0, m), "body": b}
                                          for m, (s, b) in enumerate(items)])


def test_candles_of_both_shapes_and_bad_documents(spark):
    d = docs(spark, [
        ("exch_alpha", f'[[{T0},"0.08","0.09","0.07","0.085","1"],[{T0 + 60000},"0.08","0.09","0.07","0.086"]]'),
        ("exch_gamma", f'{{"code":"0","data":[["{T0}","0.08","0.09","0.07","0.081"]]}}'),
        ("exch_delta", '{"data":[]}'),                        # empty
        ("exch_beta", '{"error": "rate limited"}'),           # error body
        ("exch_beta", f'[[{T0},"0.08","0.09"'),               # truncated
        ("exch_alpha", f'[[{T0 + 60000},"0.08","0.09","0.07","0.087"]]'),  # later document, same candle
        ("exch_alpha", f'[["x","0.08","0.09","0.07","0.088"],[{T0 + 120000},"0.1","0.1","0.1","n/a"]]'),
    ])
    got = {(r["source"], r["open_time_ms"]): str(r["close_price"]) for r in feeds.exchange_candles(d).collect()}
    assert got == {("exch_alpha", T0): "0.08500000", ("exch_alpha", T0 + 60000): "0.08700000",
                   ("exch_gamma", T0): "0.08100000"}
    bad = {r["source"]: r["bad_documents"] for r in feeds.bad_candle_documents(d).collect()}
    assert bad == {"exch_alpha": 1, "exch_gamma": 0, "exch_delta": 1, "exch_beta": 2}


def test_daily_feeds_latest_document_wins(spark):
    d = docs(spark, [
        ("tvl", '[{"date":1704067200,"tvl":10.5},{"date":1704153600,"tvl":"20.49"}]'),
        ("tvl", '[{"date":1704153600,"tvl":21.5}]'),
        ("tvl", '{"message": "internal error"}'),
        ("tvl", '[{"date":1704240000}]'),
        ("stablecoins", '[{"date":"1704067200","totalCirculating":{"peggedUSD":99.5}}]'),
        ("stablecoins", '[{"date":"1704067200","totalCirculating":{}}, {"date": null}]'),
    ])
    tvl = {r["start_ns"]: r["total"] for r in feeds.network_tvl_rows(d).collect()}
    assert tvl == {1704067200 * 10**9: 11, 1704153600 * 10**9: 22}
    st = [(r["start_ns"], r["end_ns"], r["total"]) for r in feeds.stablecoin_rows(d).collect()]
    assert st == [(1704067200 * 10**9, 1704153600 * 10**9, 100)]
    skipped = feeds.skipped_feed_documents(d, "tvl").first()["skipped_documents"]
    assert skipped == 1
    elements = feeds.skipped_feed_documents(d, "tvl").first()["skipped_elements"]
    assert elements == 1


def test_odd_elements_and_trailing_text_in_feed_documents(spark):
    d = docs(spark, [
        ("exch_alpha", f'[[{T0},"1","1","1","0.5"], "maintenance", 7, [{T0 + 60000},"1","1","1","0.6"]]'),
        ("exch_beta", f'[[{T0},"1","1","1","0.7"]] junk'),
        ("exch_gamma", f'{{"data":[17,["{T0}","1","1","1","0.8"]]}}'),
        ("tvl", '[{"date":1704067200,"tvl":10}, "late", {"date":1704153600,"tvl":20}]'),
        ("tvl", '[{"date":1704240000,"tvl":30}] junk'),
    ])
    got = sorted((r["source"], r["open_time_ms"] - T0, float(r["close_price"])) for r in feeds.exchange_candles(d).collect())
    assert got == [("exch_alpha", 0, 0.5), ("exch_alpha", 60000, 0.6), ("exch_gamma", 0, 0.8)]
    assert sorted(r["total"] for r in feeds.network_tvl_rows(d).collect()) == [10, 20]
    skipped = feeds.skipped_feed_documents(d, "tvl").first()
    assert (skipped["skipped_documents"], skipped["skipped_elements"]) == (1, 1)


def test_nft_moves_around_an_odd_element(spark):
    txn = frame(spark, "txn", [
        {"consensus_timestamp": 1, "payer_account_id": 5, "type": 14, "result": 22,
         "nft_transfer": '[{"token_id": 7, "serial_number": 1}, 3, {"token_id": 7, "serial_number": 2}]'},
        {"consensus_timestamp": 2, "payer_account_id": 5, "type": 14, "result": 22,
         "nft_transfer": '[{"token_id": 8, "serial_number": 1}] junk'}])
    got = sorted(((r["consensus_timestamp"], r["serial_number"] or 0, r["total_nfts"])
                  for r in nft_transfer_legs(txn).collect()))
    assert got == [(1, 0, 3), (1, 1, 3), (1, 2, 3)]
