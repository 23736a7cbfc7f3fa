"""Maintenance of the stored scored-event table: reload, append, benchmark run, rebuild and context repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.timeparse import row_millis
from delayscope.operators.enrich import with_calendar, with_weather
from delayscope.operators.rolling import DetectorSettings, RollingDetector
from delayscope.plans.evaluation import benchmark_summary
from delayscope.schemas import ROLLING_COLUMNS, SCORED_COLUMNS
from delayscope.sources.committed_table import CommittedTable
from delayscope.sources.delay_log import write_messages
from delayscope.sources.messages import decode_messages, encode_events, valid_events


def scored_rows(events: DataFrame, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Decoded events as rows of the scored table, with ``id`` the message id.

    Each row has the clock at which it was scored, and the latency since its
    publish clock.
    """
    detector = RollingDetector(events.select(*ROLLING_COLUMNS[:8], "produced_at_ms"), settings=settings)
    rows = detector.rows().withColumn("scored_at_ms", row_millis())
    return rows.withColumn("latency_ms", F.col("scored_at_ms") - F.col("produced_at_ms")).select(
        F.col("msg_id").alias("id"), *SCORED_COLUMNS[1:])


def reload_scored_table(raw_messages: DataFrame, table: CommittedTable,
                        settings: DetectorSettings = DetectorSettings()) -> None:
    """Replace the table's content by a fresh rolling scoring of the messages, all at once."""
    table.replace(scored_rows(valid_events(raw_messages), settings))


def append_scored_events(raw_messages: DataFrame, table: CommittedTable,
                         settings: DetectorSettings = DetectorSettings()) -> None:
    """Score the messages and add them to the table under new, unique ids, keeping every earlier row."""
    next_id = (table.read().agg(F.max("id")).first()[0] or 0) + 1
    rows = scored_rows(valid_events(raw_messages), settings)
    table.append(rows.withColumn("id", F.lit(next_id) + F.monotonically_increasing_id()))


def benchmark_run(raw_messages: DataFrame, table: CommittedTable, topic: str,
                  settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Empty the table, publish every valid message anew, score and store them, and report in one row.

    The messages are published as JSON text to the new folder ``topic``, each
    with the clock of its publication, and read back from there.
    """
    table.clear()
    fresh = decode_messages(raw_messages).withColumn("produced_at_ms", row_millis())
    write_messages(encode_events(fresh), topic, order="msg_id")
    published = raw_messages.sparkSession.read.schema("msg_id long, msg_value string").json(topic)
    reload_scored_table(published, table, settings)
    return benchmark_summary(table.read())


def rebuild_scored_table(raw_messages: DataFrame, weather: DataFrame, calendar: DataFrame, table: CommittedTable,
                         settings: DetectorSettings = DetectorSettings()) -> None:
    """Score all messages, correct their context from the lookups, and replace the table's content at once.

    A rebuild measures no latency, so its clocks and latency are null.
    """
    rows = repair_context(scored_rows(valid_events(raw_messages), settings), weather, calendar)
    table.replace(rows.withColumns({c: F.lit(None).cast("double")
                                    for c in ("latency_ms", "produced_at_ms", "scored_at_ms")}))


def repair_context(scored: DataFrame, weather: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stored events with weather and event name corrected from the lookups.

    Where a lookup has nothing for an event's hour or date, the stored value
    stays. Scores, verdicts and all other columns are kept, as are repeated
    rows; doing it again changes nothing.
    """
    known = with_weather(scored, weather, out="_weather", missing=None)
    known = with_calendar(known, calendar, out="_event")
    return known.withColumns({"weather": F.coalesce("_weather", "weather"),
                              "event": F.coalesce("_event", "event")}).select(*scored.columns)
