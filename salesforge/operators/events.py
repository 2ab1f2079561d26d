"""Visits of users, and what led to their purchases, over an event log.

A single user may cause a large share of all events.  Events are therefore first
added up per user and short time span; only these summaries, which a user can have
but so many of, are put in order per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Columns of the event log.  Read with this schema, times without a zone count as UTC.
EVENT_COLUMNS = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"

PURCHASE = "purchase"


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's events in visits that end after ``gap_minutes`` without activity.

    An event at most that long after the one before belongs to the same visit.  Rows
    without user or time are ignored, and equal rows are one event.  Columns:
    user_id, session_start, session_end, events, purchases, purchase_value.
    """
    gap = gap_minutes * 60_000_000
    bought = F.coalesce(F.col("event_type") == PURCHASE, F.lit(False))
    value = F.when(bought & F.col("value").isNotNull() & ~F.isnan("value"), F.col("value")).otherwise(0.0)
    known = events.filter("user_id is not null and ts is not null").distinct()
    # Events of one span are never further apart than the gap.
    spans = known.groupBy("user_id", F.floor(F.unix_micros("ts") / F.lit(gap)).alias("span")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"), F.count_if(bought).alias("purchases"), F.sum(value).alias("value")
    )
    in_order = Window.partitionBy("user_id").orderBy("span")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    visits = spans.withColumn("starts", F.coalesce(since > gap, F.lit(True)).cast("int")).withColumn("visit", F.sum("starts").over(in_order))
    return visits.groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"), F.sum("value").alias("purchase_value"),
    ).drop("visit")


def purchase_last_touch(events: DataFrame) -> DataFrame:
    """Each purchase with the last other event of the same user strictly before it.

    Of events at the same time, that with the greatest id counts, then that with the
    greatest type.  Rows without user, time or type are ignored, and equal rows are
    one event.  Purchases without an earlier event have NULL touch columns.
    """
    known = events.filter("user_id is not null and ts is not null and event_type is not null").distinct()
    touch = F.when(F.col("event_type") != PURCHASE, F.struct("ts", "event_id", "event_type"))
    marked = known.select("event_id", "user_id", "ts", "event_type", "value", touch.alias("touch"), F.to_date("ts").alias("day"), F.unix_micros("ts").alias("at"))
    before = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    purchases = marked.withColumn("same_day", F.max("touch").over(before)).filter(F.col("event_type") == PURCHASE)

    days = marked.groupBy("user_id", "day").agg(F.max("touch").alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user_id", "day", F.max("last").over(earlier).alias("carried"))
    last = F.coalesce("same_day", "carried")
    return purchases.join(carried, ["user_id", "day"]).select(
        "event_id", "user_id", F.col("ts").alias("purchased_at"), "value",
        last["event_id"].alias("touch_event_id"), last["event_type"].alias("touch_type"), last["ts"].alias("touched_at"),
    )
