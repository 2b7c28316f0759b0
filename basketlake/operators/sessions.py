"""Inactivity-gap sessions without one task per visitor.

A visitor's sessions are runs of events (ordered by time, then id) whose
gaps are at most ``gap_seconds``.  Ordering a monitoring bot's whole history
in one window partition would put a tenth of all events in one task, so the
work is split by UTC day:

1. Within each (visitor, day): a window marks where a gap is exceeded and
   numbers the day's local sessions.
2. One summary row per (visitor, day) holds the first and last event time
   and the number of local sessions.  A window over these summaries (at most
   one row per visitor and calendar day) decides whether a day's first
   session continues the previous day's last one and gives each day an
   offset of sessions started before it.
3. The global session number is offset + local number (minus one when the
   day continues the previous session).

Sessions are then aggregated with a hash aggregate, which has a map-side
partial step, so a session of any length is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(events: DataFrame, user: str = "customer_id", time: str = "event_time",
                    tiebreak: str = "event_id", gap_seconds: int = 1800) -> DataFrame:
    """Add ``session_no`` (1-based per user, by time) to every event."""
    micros = F.unix_micros(F.col(time))
    gap = gap_seconds * 1_000_000
    e = events.withColumn("__t", micros).withColumn("__day", F.to_date(F.col(time)))
    local_w = Window.partitionBy(user, "__day").orderBy("__t", tiebreak)
    prev_t = F.lag("__t").over(local_w)
    e = e.withColumn("__new", F.when(prev_t.isNull() | ((F.col("__t") - prev_t) > gap), 1).otherwise(0))
    e = e.withColumn("__local", F.sum("__new").over(local_w.rowsBetween(Window.unboundedPreceding, 0)))
    days = e.groupBy(user, "__day").agg(F.min("__t").alias("__first"), F.max("__t").alias("__last"),
                                         F.max("__local").alias("__n"))
    day_w = Window.partitionBy(user).orderBy("__day")
    prev_last = F.lag("__last").over(day_w)
    days = days.withColumn("__cont", F.when(prev_last.isNotNull() & ((F.col("__first") - prev_last) <= gap), 1)
                           .otherwise(0))
    days = days.withColumn("__started", F.col("__n") - F.col("__cont"))
    days = days.withColumn("__offset", F.coalesce(
        F.sum("__started").over(day_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = e.join(days.select(user, "__day", "__offset", "__cont"), [user, "__day"])
    return (out.withColumn("session_no", (F.col("__offset") + F.col("__local") - F.col("__cont")).cast("int"))
            .drop("__t", "__day", "__new", "__local", "__offset", "__cont"))


def merge_intervals(items: DataFrame, user: str = "customer_id", first: str = "__first", last: str = "__last",
                    gap: int = 1800 * 1_000_000) -> DataFrame:
    """Number the sessions formed by time intervals (events or open sessions).

    Items are ordered per user by (first, last); an item starts a new
    session when its start is more than ``gap`` after the latest end of all
    items before it.  Times are microseconds.  The work is split by the UTC
    day of ``first``: a window per (user, day) sees only that day's items,
    and the latest end of all earlier days comes from a window over one
    summary row per (user, day).  Adds ``session_no`` (1-based per user).
    """
    day_of = F.floor(F.col(first) / F.lit(86_400_000_000)).cast("long")
    it = items.withColumn("__d", day_of)
    days = it.groupBy(user, "__d").agg(F.max(last).alias("__day_last"))
    by_day = Window.partitionBy(user).orderBy("__d")
    days = days.withColumn("__pm", F.max("__day_last").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    it = it.join(days.select(user, "__d", "__pm"), [user, "__d"])
    # Both passes below share one sort, so tied (identical) items keep one order.
    in_day = Window.partitionBy(user, "__d").orderBy(first, last)
    it = it.withColumn("__lm", F.max(last).over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    reach = F.greatest(F.col("__lm"), F.col("__pm"))
    it = it.withColumn("__new", F.when(reach.isNull() | ((F.col(first) - reach) > gap), 1).otherwise(0))
    it = it.withColumn("__local", F.sum("__new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    starts = it.groupBy(user, "__d").agg(F.sum("__new").alias("__started"))
    starts = starts.withColumn("__offset", F.coalesce(
        F.sum("__started").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = it.join(starts.select(user, "__d", "__offset"), [user, "__d"])
    return (out.withColumn("session_no", (F.col("__offset") + F.col("__local")).cast("int"))
            .drop("__d", "__lm", "__pm", "__new", "__local", "__offset"))
