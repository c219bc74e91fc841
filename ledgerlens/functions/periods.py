"""Calendar periods over nanosecond timestamps.

Timestamps are longs of nanoseconds since the epoch (UTC). Spark timestamps
hold microseconds and depend on the session time zone, so buckets are found
with integer arithmetic on the long itself: fixed-length periods with
``pmod``; months, quarters, years and centuries through ``DateType``
functions, which have no time zone. Converting through a double would move
the last nanoseconds of a bucket into the next one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_MICRO = 1_000
MINUTE_NS = 60 * 10**9
HOUR_NS = 3600 * 10**9
DAY_NS = 86400 * 10**9
WEEK_NS = 7 * DAY_NS
# 1970-01-05 was the first Monday after the epoch; weeks start on Monday.
_MONDAY_OFFSET_NS = 4 * DAY_NS

FIXED_NS = {"minute": MINUTE_NS, "hour": HOUR_NS, "day": DAY_NS, "week": WEEK_NS}
MONTHS = {"month": 1, "quarter": 3, "year": 12}
PERIODS = ("minute", "hour", "day", "week", "month", "quarter", "year")
ALL_PERIODS = PERIODS + ("century",)

# Nominal seconds per period, used for rates: a month is 30 days, a quarter
# 90 days and a year 365.25 days.
NOMINAL_SECONDS = {
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 604800,
    "month": 2592000,
    "quarter": 7776000,
    "year": 31557600,
}

_TRUNC_UNIT = {"month": "MM", "quarter": "QUARTER", "year": "YEAR"}


def check_period(period: str, allow_century: bool = False) -> str:
    allowed = ALL_PERIODS if allow_century else PERIODS
    if period not in allowed:
        raise ValueError(f"unknown period {period!r}; expected one of {', '.join(allowed)}")
    return period


def _day_date_sql(c: str) -> str:
    return f"date_from_unix_date(CAST((({c}) - pmod(({c}), {DAY_NS})) div {DAY_NS} AS INT))"


def bucket_start_sql(c: str, period: str) -> str:
    """SQL text of the bucket start (ns) of the ns expression ``c``."""
    check_period(period, allow_century=True)
    if period in ("minute", "hour", "day"):
        return f"(({c}) - pmod(({c}), {FIXED_NS[period]}))"
    if period == "week":
        return f"(({c}) - pmod(({c}) - {_MONDAY_OFFSET_NS}, {WEEK_NS}))"
    day = _day_date_sql(c)
    if period == "century":
        # Centuries start on 2001-01-01, 2101-01-01, ...
        y = f"year({day})"
        first = f"(2001 + 100 * CAST(floor((({y}) - 2001) / 100.0) AS INT))"
        return f"(CAST(unix_date(make_date({first}, 1, 1)) AS BIGINT) * {DAY_NS})"
    return f"(CAST(unix_date(trunc({day}, '{_TRUNC_UNIT[period]}')) AS BIGINT) * {DAY_NS})"


def bucket_start(c: str, period: str) -> Column:
    """Start (ns) of the calendar period holding the ns column ``c``."""
    return F.expr(bucket_start_sql(c, period))


def add_periods_sql(c: str, period: str, k: int | str = 1) -> str:
    """SQL text of ``c`` plus ``k`` calendar periods. ``c`` may have a time of
    day; months keep it and clamp the day of month (Jan 31 + 1 month = Feb 28/29)."""
    check_period(period, allow_century=True)
    if period in FIXED_NS:
        return f"(({c}) + CAST({k} AS BIGINT) * {FIXED_NS[period]})"
    months = 1200 if period == "century" else MONTHS[period]
    day = _day_date_sql(c)
    tod = f"pmod(({c}), {DAY_NS})"
    return (
        f"(CAST(unix_date(add_months({day}, CAST({k} AS INT) * {months})) AS BIGINT) * {DAY_NS}"
        f" + {tod})"
    )


def add_periods(c: str, period: str, k: int | str = 1) -> Column:
    return F.expr(add_periods_sql(c, period, k))


# ---- driver-side scalars -------------------------------------------------

_EPOCH = _dt.date(1970, 1, 1)


def _date_of(t_ns: int) -> _dt.date:
    return _EPOCH + _dt.timedelta(days=t_ns // DAY_NS)


def _ns_of(d: _dt.date) -> int:
    return (d - _EPOCH).days * DAY_NS


def _add_months(d: _dt.date, months: int) -> _dt.date:
    m = d.month - 1 + months
    y = d.year + m // 12
    m = m % 12 + 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30,
            31, 31, 30, 31, 30, 31][m - 1]
    return _dt.date(y, m, min(d.day, last))


def bucket_start_value(t_ns: int, period: str) -> int:
    """Python twin of :func:`bucket_start` for scalar arguments."""
    check_period(period, allow_century=True)
    if period in ("minute", "hour", "day"):
        return t_ns - t_ns % FIXED_NS[period]
    if period == "week":
        return t_ns - (t_ns - _MONDAY_OFFSET_NS) % WEEK_NS
    d = _date_of(t_ns)
    if period == "month":
        return _ns_of(d.replace(day=1))
    if period == "quarter":
        return _ns_of(_dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1))
    if period == "year":
        return _ns_of(_dt.date(d.year, 1, 1))
    first = 2001 + 100 * ((d.year - 2001) // 100)
    return _ns_of(_dt.date(first, 1, 1))


def add_periods_value(t_ns: int, period: str, k: int = 1) -> int:
    check_period(period, allow_century=True)
    if period in FIXED_NS:
        return t_ns + k * FIXED_NS[period]
    months = 1200 if period == "century" else MONTHS[period]
    tod = t_ns % DAY_NS
    return _ns_of(_add_months(_date_of(t_ns), k * months)) + tod


def periods_between(first_bucket: int, last_bucket: int, period: str) -> int:
    """Number of calendar buckets from ``first_bucket`` to ``last_bucket``
    inclusive (both must be bucket starts)."""
    if last_bucket < first_bucket:
        return 0
    if period in FIXED_NS:
        return (last_bucket - first_bucket) // FIXED_NS[period] + 1
    a, b = _date_of(first_bucket), _date_of(last_bucket)
    months = (b.year - a.year) * 12 + (b.month - a.month)
    step = 1200 if period == "century" else MONTHS[period]
    return months // step + 1
