"""Wall-clock timestamp parsing and the hour and day keys used for lookups.

Event time has no offset: it is local wall-clock time and stays
``timestamp_ntz`` throughout, so a time inside a daylight-saving gap is kept
as written instead of being shifted by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time as sent in messages, with up to six fractional digits.
# Patterns end in \z so that a trailing line break does not pass.
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# A zero-padded calendar date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Hour and minute of the delay log, one or two digits each.
LOG_TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})\z"


def parse_iso_local(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]`` naming a real date-time, else null."""
    return F.when(text.rlike(ISO_LOCAL_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_date(text: Column) -> Column:
    """A zero-padded ``YYYY-MM-DD`` naming a real date, else null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


# Texts are built from the timestamp's fields: field extraction on a
# timestamp_ntz involves no time zone, while date_format would read it in the
# session zone and move a time that falls in that zone's daylight-saving gap.

def hour_key(ts: Column) -> Column:
    """``YYYY-MM-DDTHH`` of a wall-clock timestamp: the weather lookup key."""
    # A date's text has a plus sign before years of five digits.
    day = F.ltrim(F.to_date(ts).cast("string"), F.lit("+"))
    return F.concat(day, F.lit("T"), F.lpad(F.hour(ts).cast("string"), 2, "0"))


def second_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` of a wall-clock timestamp."""
    return F.format_string("%04d-%02d-%02dT%02d:%02d:%02d", F.year(ts), F.month(ts), F.dayofmonth(ts),
                           F.hour(ts), F.minute(ts), F.second(ts))


def iso_text(ts: Column) -> Column:
    """ISO text of a wall-clock timestamp, with a fraction only when it has one."""
    base = second_text(ts)
    micros = F.pmod(F.unix_micros(F.to_utc_timestamp(ts, "UTC")), F.lit(1_000_000))
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def epoch_millis_now() -> Column:
    """The current clock in epoch milliseconds, as a double."""
    return F.unix_micros(F.current_timestamp()).cast("double") / F.lit(1000.0)


def row_millis() -> Column:
    """The clock in epoch milliseconds at which each single row is worked on, as a double."""
    return F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("double")
