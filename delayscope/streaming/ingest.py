"""Streaming ingest: decode arriving messages into an events sink and a rejects sink.

A message may land twice, and any time late, so copies are dropped by
``msg_id`` without a time limit: the state store keeps every id seen, and no
message is lost for being late. Context enrichment joins the decoded stream with static lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.operators.enrich import context_risk
from delayscope.sources.messages import parse_messages
from delayscope.schemas import EVENT_COLUMNS
from delayscope.streaming.triggers import raise_if_failed, start_available


def parsed_once(messages: DataFrame) -> DataFrame:
    """Parsed messages with landed copies dropped."""
    return parse_messages(messages.dropDuplicates(["msg_id"]))


def _append(df: DataFrame, path: str, checkpoint: str):
    return start_available(df.sparkSession, df.writeStream.format("parquet").option("path", path)
                           .outputMode("append"), checkpoint)


def run_decode_stream(messages: DataFrame, events_sink: str, rejects_sink: str, checkpoint: str) -> None:
    """Decode everything available into the two sinks and stop."""
    parsed = parsed_once(messages)
    q1 = _append(parsed.where(F.col("reason").isNull()).select(*EVENT_COLUMNS), events_sink, f"{checkpoint}/events")
    q2 = _append(parsed.where(F.col("reason").isNotNull()).select("msg_id", "msg_value", "reason"),
                 rejects_sink, f"{checkpoint}/rejects")
    q1.awaitTermination()
    q2.awaitTermination()
    raise_if_failed(q1, q2)


def run_enrich_stream(messages: DataFrame, weather_lookup: DataFrame, calendar: DataFrame, watch: DataFrame,
                      sink: str, checkpoint: str) -> T.StructType:
    """Attach watch-list, rush-hour, weather and calendar context and the risk to arriving events.

    Returns the sink's schema, which a sink without rows doesn't tell.
    """
    parsed = parsed_once(messages)
    events = parsed.where(F.col("reason").isNull()).select("msg_id", "ts", "station")
    enriched = context_risk(events, weather_lookup, calendar, watch).select(
        "msg_id", "on_watch", "rush", "weather_lookup", "event_lookup", "risk")
    q = _append(enriched, sink, checkpoint)
    q.awaitTermination()
    raise_if_failed(q)
    return enriched.schema
