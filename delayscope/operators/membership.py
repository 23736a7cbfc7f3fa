"""Network membership: events whose station is not a stop of their route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.config import broadcast_if_small


def off_route_events(events: DataFrame, stops: DataFrame) -> DataFrame:
    """Events whose exact (route, station) pair is not in the network table.

    A null station never matches. Nothing is removed from the events
    themselves; this is a report beside them.
    """
    pairs = broadcast_if_small(stops.select("route", "station").distinct())
    cond = (F.col("e.route") == F.col("s.route")) & (F.col("e.station") == F.col("s.station"))
    return events.alias("e").join(pairs.alias("s"), cond, "left_anti").select("e.*")
