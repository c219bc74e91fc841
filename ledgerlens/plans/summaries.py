"""Stored summaries of the ledger, from which loads compute without history.

Three tables are kept: hourly sums by transaction type, each day's active members,
and when each member joined each population. A load extends them by the events
since the last one. Running totals, released supply and distinct counts of long
periods then come from them alone, and equal those of the whole ledger.

Events that reach the ledger after their time was summarised are not in them. Where
that happens, leave some time between the events and the load, or start anew in
another folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import DAY_NS, HOUR_NS
from ..operators import activity, populations, rollup
from ..sources.ledger import Ledger
from .segments import Segments


@dataclass
class Summaries:
    hours: Segments
    members: Segments
    arrivals: Segments

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Summaries:
        return cls(
            Segments(spark, f"{root}/hours", rollup.ROLLUP_SCHEMA, rollup.merged),
            Segments(spark, f"{root}/members", activity.MEMBER_SCHEMA, activity.merged_members),
            Segments(spark, f"{root}/arrivals", populations.ARRIVAL_SCHEMA))

    def extend_hours(self, ledger: Ledger, upto: int) -> Segments:
        """Hourly sums of all events up to ``upto``."""
        return self.hours.extend(upto, lambda after, upto: rollup.hourly_rollup(
            *[ledger.scan(t, after + 1, upto) for t in ("txn", "contract_result", "crypto_transfer")]))

    def extend_members(self, ledger: Ledger, upto: int) -> Segments:
        """Active members of each day up to ``upto``."""
        return self.members.extend(upto, lambda after, upto: activity.active_members(
            ledger.scan("txn", after + 1, upto), ledger.scan("contract_result", after + 1, upto)))

    def extend_arrivals(self, ledger: Ledger, upto: int) -> Segments:
        """First arrivals up to ``upto``: those of the new events, unless the member
        is known."""
        known = self.arrivals.read().select("population", "member")
        return self.arrivals.extend(upto, lambda after, upto: populations.arrivals(
            ledger.entity, ledger.scan("erc_token_transfer", after + 1, upto), after, upto)
            .join(known, ["population", "member"], "left_anti"))

    def extend(self, ledger: Ledger, upto: int) -> None:
        for extend in (self.extend_hours, self.extend_members, self.extend_arrivals):
            extend(ledger, upto)


def _part(table: Segments, length: int, start: int, end: int) -> DataFrame | None:
    """The stored buckets of ``length`` from ``start`` up to ``end``, if the table
    reaches so far and can be cut there."""
    if start % length or end % length or table.covered < end:
        return None
    # The bucket at ``end`` has just that moment, unless the table goes on.
    last = F.col("start_ns") <= end if table.covered == end else F.col("start_ns") < end
    return table.read().filter((F.col("start_ns") >= start) & last)


def hours_between(summaries: Summaries | None, start: int, end: int) -> DataFrame | None:
    return summaries and _part(summaries.hours, HOUR_NS, start, end)


def days_between(summaries: Summaries | None, start: int, end: int) -> DataFrame | None:
    return summaries and _part(summaries.members, DAY_NS, start, end)
