"""Only text that is exactly one JSON array has elements. Broken texts are made
up for the test."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.json import json_elements
from ledgerlens.sources import feeds
from ledgerlens.sources.nft_legs import nft_transfer_legs

from frames import D1, frame, txn

GOOD = ["[]", "[1]", "[1, 2]", "\n[1]\n", " \t\r\n[1] ", '["a,b]", {"x": [1, 2]}]', "[[1], [2]]", "[null, 1]"]
BAD = [None, "", " ", "1", '"[1]"', "{}", '{"d": [1]}', "[1]} x", '[1], "e": 2', "[1]] x", "[1], [2]", "[1] x", "[1", "1]",
       "[1], 2", '[1]}, {"d":[2]', "[1,]"]


def test_elements_of_exactly_one_array(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(GOOD + BAD)], "id int, body string")
    got = {r["id"]: r["e"] for r in rows.select("id", json_elements(F.col("body")).alias("e")).collect()}
    for i, text in enumerate(GOOD):
        assert [None if e is None else json.loads(e) if e[:1] in '[{"0123456789' else e for e in got[i]] == [
            e for e in json.loads(text)], text
    assert all(got[len(GOOD) + i] is None for i in range(len(BAD))), BAD


@pytest.mark.parametrize("around, moves", [("@", 1), ("\n@\n", 1), ("@} x", 0), ('@, "e": [2]', 0), ("@] x", 0)])
def test_nft_moves_and_feeds_reject_text_around_the_array(spark, around, moves):
    def text(inner):
        return around.replace("@", inner)

    legs = nft_transfer_legs(txn(spark, [{"consensus_timestamp": D1, "nft_transfer": text('[{"token_id": 7, "serial_number": 1}]')}]))
    assert legs.count() == moves
    docs = frame(spark, "feed_document", [{**d, "fetched_at": datetime(2024, 1, 2)} for d in [
        {"source": "exch_alpha", "body": text('[[1704067200000, "1", "2", "1", "1.5", "9"]]')},
        {"source": "exch_gamma", "body": text('{"data": [["1704067200000", "1", "2", "1", "1.5", "9"]]}')},
        {"source": "tvl", "body": text('[{"date": 1704067200, "tvl": 5}]')},
        {"source": "stablecoins", "body": text('[{"date": "1704067200", "totalCirculating": {"peggedUSD": 3}}]')},
        {"source": "latency", "body": text('[{"metric": {}, "values": [[1704067200, "2.5"]]}]')}]])
    assert feeds.exchange_candles(docs).count() == 2 * moves
    assert feeds.network_tvl_rows(docs).count() == moves
    assert feeds.stablecoin_rows(docs).count() == moves
    assert feeds.latency_rows(docs).count() == moves
