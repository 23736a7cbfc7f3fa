"""Event calendar: load the date-to-name lookup and report unusable keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.timeparse import parse_iso_date


def _parsed(calendar: DataFrame) -> DataFrame:
    return calendar.select("day_key", "event_name", parse_iso_date(F.col("day_key")).alias("day"))


def calendar_lookup(calendar: DataFrame) -> DataFrame:
    """Days with their event name; keys that are not zero-padded real dates are left out."""
    return (
        _parsed(calendar)
        .where(F.col("day").isNotNull() & F.col("event_name").isNotNull())
        .select("day", "event_name")
    )


def calendar_rejects(calendar: DataFrame) -> DataFrame:
    """Calendar rows the lookup leaves out, with the reason."""
    p = _parsed(calendar)
    reason = F.when(F.col("day").isNull(), F.lit("bad_day_key")).when(
        F.col("event_name").isNull(), F.lit("missing_name")
    )
    return p.select("day_key", "event_name", reason.alias("reason")).where(F.col("reason").isNotNull())
