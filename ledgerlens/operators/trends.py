"""Active members over trailing windows, split by what they did before.

A member is in the window of ``w`` days that ends with a day if its last activity
up to that day is less than ``w`` days old. So each activity counts from its own
day until the window leaves it or the next activity takes over, and the member is
lost for as long after that. Activities are first counted by day, distance to the
next one and whether they are the member's first; spans of days are then added up
from a few such counts instead of one row per member, day and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import DAY_NS

WINDOWS = (1, 7, 30, 90, 365)


def activity_trends(members: DataFrame, now: int, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """``name, day, window_days, total, new_total, retained_total, returned_total,
    lost_total`` for each day from a name's first activity to the last day that
    ended by ``now``. ``members`` is the table of :func:`.activity.active_members`
    by day."""
    names = F.array_compact(F.array(
        F.when(F.col("contract"), F.lit("active_contracts")),
        F.when(~F.col("contract") & F.col("ok"), F.lit("active_accounts")),
        F.when(F.col("dev"), F.lit("active_developer_accounts"))))
    last = now // DAY_NS - 1
    days = members.select(F.explode(names).alias("name"), "member", F.expr(f"CAST(start_ns div {DAY_NS} AS INT)").alias("day"))
    own = Window.partitionBy("name", "member").orderBy("day")
    # Beyond twice the longest window, the distance to the next activity doesn't matter.
    far = 2 * max(windows)
    counts = (days.select("name", "day", F.least(F.coalesce(F.lead("day").over(own) - F.col("day"), F.lit(far)), F.lit(far)).alias("gap"),
                          F.lag("day").over(own).isNull().alias("first"))
              .groupBy("name", "day", "gap", "first").agg(F.count("*").alias("n")))
    spans = counts.select("*", F.explode(F.array(*[F.lit(w) for w in windows])).alias("w"))
    day, gap, w, n, none = F.col("day"), F.col("gap"), F.col("w"), F.col("n"), F.lit(0)
    born = F.when(F.col("first"), n).otherwise(none)

    def change(at, total, new, lost):
        return F.struct(at.cast("int").alias("day"), total.cast("long").alias("total"), new.cast("long").alias("new"),
                        lost.cast("long").alias("lost"))

    changes = spans.select("name", "w", F.explode(F.array(
        change(day, n, born, none), change(day + F.least(gap, w), -n, none, none), change(day + w, none, -born, none),
        # Lost from the day that the window leaves the activity until the next one, at most for w days.
        change(day + w, none, none, F.when(gap > w, n).otherwise(none)),
        change(day + F.least(gap, 2 * w), none, none, F.when(gap > w, -n).otherwise(none)))).alias("c")).select("name", "w", "c.*")
    daily = changes.groupBy("name", "w", "day").agg(*[F.sum(c).alias(c) for c in ("total", "new", "lost")])
    grid = days.groupBy("name").agg(F.min("day").alias("first")).select(
        "name", F.explode(F.sequence(F.col("first"), F.lit(last))).alias("day"), F.array(*[F.lit(w) for w in windows]).alias("w")
    ).select("name", "day", F.explode("w").alias("w"))
    upto = Window.partitionBy("name", "w").orderBy("day")
    running = grid.join(daily, ["name", "w", "day"], "left").select(
        "name", "w", "day", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("total", "new", "lost")])
    # Members of the window before stayed or are lost.
    before = running.select("name", "w", (F.col("day") + F.col("w")).alias("day"), F.col("total").alias("before"))
    return running.join(before, ["name", "w", "day"], "left").withColumn(
        "retained", F.coalesce("before", F.lit(0)) - F.col("lost")).select(
        "name", F.date_from_unix_date("day").alias("day"), F.col("w").alias("window_days"), "total",
        F.col("new").alias("new_total"), F.col("retained").alias("retained_total"),
        (F.col("total") - F.col("new") - F.col("retained")).alias("returned_total"), F.col("lost").alias("lost_total"))
