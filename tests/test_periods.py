"""Calendar buckets on nanosecond longs, and their Python twins."""

import pytest
from pyspark.sql import functions as F

from frames import D, D1
from ledgerlens.functions.periods import (
    add_periods,
    add_periods_value,
    bucket_start,
    bucket_start_value,
    periods_between,
)

CASES = [
    D1 - 1,                       # last nanosecond of 2023
    D1, D1 + 1,
    D1 + 31 * D - 1,              # last nanosecond of January 2024
    1_709_164_800_000_000_000,    # 2024-02-29
    1_719_791_999_999_999_999,    # last nanosecond of Q2 2024
    1_767_225_599_999_999_999,    # last nanosecond of 2025
    978_307_200_000_000_000,      # 2001-01-01, a century start
    978_307_199_999_999_999,
    9_223_372_036_854_775_807,    # the greatest long (year 2262)
]
PERIODS = ["minute", "hour", "day", "week", "month", "quarter", "year", "century"]


@pytest.mark.parametrize("period", PERIODS)
def test_spark_bucket_equals_python_twin(spark, period):
    df = spark.createDataFrame([(t,) for t in CASES], "t long")
    got = [r[0] for r in df.select(bucket_start("t", period)).collect()]
    assert got == [bucket_start_value(t, period) for t in CASES]


def test_known_bucket_starts():
    assert bucket_start_value(D1 - 1, "day") == D1 - D  # the last nanosecond stays in its day
    assert bucket_start_value(D1 + 5 * D, "week") == D1  # 2024-01-06 is in the week of Monday 01-01
    assert bucket_start_value(D1 + 7 * D, "week") == D1 + 7 * D
    assert bucket_start_value(1_709_164_800_000_000_000, "month") == 1_706_745_600_000_000_000
    assert bucket_start_value(1_719_791_999_999_999_999, "quarter") == 1_711_929_600_000_000_000
    assert bucket_start_value(D1 + 100 * D, "century") == 978_307_200_000_000_000
    assert bucket_start_value(946_684_800_000_000_000, "century") == -2_177_452_800_000_000_000


def test_month_steps_from_an_anchor_clamp_without_drift(spark):
    jan31 = 1_706_659_200_000_000_000 + 6 * 3_600_000_000_000  # 2024-01-31 06:00
    assert add_periods_value(jan31, "month", 1) == 1_709_186_400_000_000_000  # 2024-02-29 06:00
    assert add_periods_value(jan31, "month", 2) == 1_711_864_800_000_000_000  # 2024-03-31 06:00
    df = spark.createDataFrame([(jan31,)], "t long")
    got = df.select(add_periods("t", "month", 2)).first()[0]
    assert got == add_periods_value(jan31, "month", 2)


def test_periods_between():
    assert periods_between(D1, D1 + 2 * D, "day") == 3
    assert periods_between(D1, 1_711_929_600_000_000_000, "quarter") == 2
    assert periods_between(D1, D1 - D, "day") == 0


def test_unknown_period_is_rejected(spark):
    with pytest.raises(ValueError):
        bucket_start("t", "fortnight")
    with pytest.raises(ValueError):
        spark.range(1).select(F.lit(1)).transform(lambda d: d.withColumn("x", bucket_start("id", "decade")))


def test_random_timestamps_match_the_python_twin(spark):
    import random

    rng = random.Random(7)
    cases = [rng.randrange(0, 4_102_444_800 * 10**9) for _ in range(400)]
    # Add the nanoseconds around random day, month and year boundaries.
    for t in cases[:50]:
        for p in ("day", "month", "year"):
            b = bucket_start_value(t, p)
            cases += [b - 1, b, b + 1]
    df = spark.createDataFrame([(t,) for t in cases], "t long")
    for period in PERIODS:
        got = [r[0] for r in df.select(bucket_start("t", period)).collect()]
        assert got == [bucket_start_value(t, period) for t in cases], period
        if period != "century":  # three centuries from 2100 leave the nanosecond range
            nxt = [r[0] for r in df.select(add_periods("t", period, 3)).collect()]
            assert nxt == [add_periods_value(t, period, 3) for t in cases], period
