"""Weather coverage: local hours of the message span that the lookup lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.config import broadcast_if_small
from delayscope.functions.timeparse import hour_key

# Time zone whose clock the event times and weather hours follow; its
# daylight-saving gaps are hours that never happen on the wall clock.
DEFAULT_TIME_ZONE = "America/Toronto"


def span_hours(events: DataFrame, time_zone: str = DEFAULT_TIME_ZONE, ts: str = "ts") -> DataFrame:
    """Every wall-clock hour from the earliest to the latest event, gaps skipped."""
    def hour_of(c):
        return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))

    bounds = events.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).select(
        hour_of(F.col("lo")).alias("lo"), hour_of(F.col("hi")).alias("hi"))
    # Hour offsets are integers and are added to a timestamp_ntz, which is plain
    # wall-clock arithmetic; a timestamp sequence would step in the session zone.
    steps = F.sequence(F.lit(0), F.timestamp_diff("HOUR", F.col("lo"), F.col("hi")).cast("int"))
    hours = bounds.where(F.col("lo").isNotNull()).select(
        "lo", F.explode(steps).alias("i")
    ).select(F.timestamp_add("HOUR", F.col("i"), F.col("lo")).alias("h"))
    # A wall-clock hour exists when it survives a trip to UTC and back; an hour the
    # clocks skip comes back shifted. Both conversions stay in timestamp_ntz, so the
    # session time zone plays no part.
    zone, utc = F.lit(time_zone), F.lit("UTC")
    round_trip = F.convert_timezone(utc, zone, F.convert_timezone(zone, utc, F.col("h")))
    exists = hour_key(round_trip) == hour_key(F.col("h"))
    return hours.where(exists).select(hour_key(F.col("h")).alias("hour_key"))


def weather_gaps(events: DataFrame, lookup: DataFrame, time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Hours in the span with no lookup entry, and how many events fall in each.

    An hour that the clocks skip counts only if an event carries it.
    """
    per_hour = events.groupBy(hour_key(F.col("ts")).alias("hour_key")).agg(F.count(F.lit(1)).alias("messages"))
    hours = span_hours(events, time_zone).union(per_hour.select("hour_key")).distinct()
    missing = hours.join(broadcast_if_small(lookup.select("hour_key")), "hour_key", "left_anti")
    return missing.join(per_hour, "hour_key", "left").select(
        "hour_key", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")
    )
