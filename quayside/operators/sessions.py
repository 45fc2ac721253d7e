"""Gap-based sessions over event streams, split so a hot entity is not one task.

A new session starts at an entity's first event and at every event more than
``gap_seconds`` after the previous one. A plain window partitioned by the
entity would sort every event of a hot entity in one task, so the work is
split by (entity, day):

1. One window over (entity, day), ordered by time, finds the gaps inside each
   day and keeps a running count of the sessions that start inside the day
   (every event but the day's first).
2. A per-(entity, day) summary (first and last time, starts inside the day)
   has at most one row per active day. A window over it per entity decides
   whether the day's first event opens a session (gap from the previous
   active day's last event) and sums the starts of all earlier days.
3. Session number = starts before the day + (1 if the day's first event
   starts a session) + starts inside the day up to the event.

Only step 1 touches every event; the summary is aggregated on the same
(entity, day) partitioning, so it adds no shuffle of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, entity: str, ts: str, gap_seconds: int,
               order_tiebreak: str | None = None) -> DataFrame:
    """Add ``session_number`` (1, 2, ... per entity in time order) to each event row."""
    day = "_day"
    secs = F.unix_seconds(F.col(ts))
    order = [F.col(ts)] + ([F.col(order_tiebreak)] if order_tiebreak else [])
    wd = Window.partitionBy(entity, day).orderBy(*order)
    prev = F.lag(secs).over(wd)
    inner_start = F.coalesce((secs - prev) > gap_seconds, F.lit(False)).cast("int")
    ev = (events.withColumn(day, F.to_date(F.col(ts)))
          .withColumn("_inner_start", inner_start)
          .withColumn("_inner_run", F.sum("_inner_start").over(
              wd.rowsBetween(Window.unboundedPreceding, 0))))

    days = ev.groupBy(entity, day).agg(F.min(secs).alias("_first"), F.max(secs).alias("_last"),
                                       F.sum("_inner_start").alias("_inner"))
    wdays = Window.partitionBy(entity).orderBy(day)
    prev_last = F.lag("_last").over(wdays)
    opens = (prev_last.isNull() | ((F.col("_first") - prev_last) > gap_seconds)).cast("int")
    days = days.withColumn("_opens", opens).withColumn(
        "_before", F.coalesce(F.sum(F.col("_opens") + F.col("_inner")).over(
            wdays.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    ev = ev.join(days.select(entity, day, "_before", "_opens"), [entity, day], "left")
    number = F.col("_before") + F.col("_opens") + F.col("_inner_run")
    return (ev.withColumn("session_number", number.cast("int"))
            .drop(day, "_inner_start", "_inner_run", "_before", "_opens"))
