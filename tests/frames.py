"""Tiny typed frames built by the tests (all values made up for the tests)."""

from __future__ import annotations

from ledgerlens.sources import schemas

D = 86_400_000_000_000
H = 3_600_000_000_000
MIN = 60_000_000_000
D1 = 1_704_067_200_000_000_000  # 2024-01-01 00:00 UTC, a Monday
D2, D3, D4 = D1 + D, D1 + 2 * D, D1 + 3 * D


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.TABLES[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def txn(spark, rows):
    defaults = {"payer_account_id": 1001, "type": 14, "result": 22, "charged_tx_fee": 100}
    return frame(spark, "txn", [{**defaults, **r} for r in rows])
