"""The scheduled metric loads over a span of time."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from ..functions.periods import DAY_NS, MINUTE_NS, add_periods_value, bucket_start_value
from ..sources.ledger import Ledger
from .loads import LoadReport, load_metrics, load_metrics_beta, load_metrics_minute
from .store import MetricStore

# When each load runs: once per calendar period, this long after its start (UTC).
SCHEDULE = {
    "minute": ("minute", 0),
    "hour": ("hour", MINUTE_NS),
    "day": ("day", 2 * MINUTE_NS),
    "beta": ("day", 3 * MINUTE_NS),
    "week": ("week", 6 * DAY_NS + 2 * MINUTE_NS),
    "month": ("month", 4 * MINUTE_NS),
    "quarter": ("quarter", 8 * MINUTE_NS),
    "year": ("year", 14 * MINUTE_NS),
}
DEFAULT_JOBS = ("day", "beta", "week", "month", "quarter", "year")
# 2025-12-28 to 2026-01-01 00:15, a span in which every default load is due.
DEFAULT_FROM_NS = 1_766_880_000_000_000_000
DEFAULT_TO_NS = 1_767_226_500_000_000_000

log = logging.getLogger(__name__)


def due(jobs: Sequence[str], start: int, end: int) -> list[tuple[int, str]]:
    """``(time, job)`` of every load due in ``[start, end)``, in order of time."""
    runs = []
    for job in jobs:
        period, offset = SCHEDULE[job]
        bucket = bucket_start_value(start, period)
        while bucket + offset < end:
            if bucket + offset >= start:
                runs.append((bucket + offset, job))
            bucket = add_periods_value(bucket, period)
    return sorted(runs, key=lambda run: run[0])


def run_schedule(
    ledger: Ledger, store: MetricStore, start: int = DEFAULT_FROM_NS, end: int = DEFAULT_TO_NS,
    jobs: Sequence[str] = DEFAULT_JOBS,
) -> tuple[MetricStore, list[LoadReport]]:
    """Run every load due in ``[start, end)``, each on the store that the one
    before left. A metric that fails is reported and logged; the others load,
    and the failed one resumes from its cursor at the next run."""
    reports = []
    for now, job in due(jobs, start, end):
        if job == "beta":
            store = load_metrics_beta(ledger, store, now)
            continue
        if job == "minute":
            store, report = load_metrics_minute(ledger, store, now)
        else:
            store, report = load_metrics(ledger, store, job, now)
        for metric, reason in report.failed.items():
            log.warning("%s load at %d: %s failed: %s", job, now, metric, reason)
        reports.append(report)
    return store, reports
