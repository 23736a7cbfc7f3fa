"""Raw event messages: decode, quarantine, de-duplicate and encode.

A message is valid when its text is one JSON object whose ``ts`` is an ISO
local date-time string naming a real date-time, whose ``route`` is a JSON
string and whose ``delay_min`` is a finite JSON number. Every other message
goes to the quarantine with the first rule it breaks, so nothing is silently
dropped. Parsing is one ``from_json`` pass with a declared schema whose values
are variants: the JSON type of each key is checked JVM-side, and a number sent
as text (``"7.7"``) is told apart from a number (``7.7``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.functions.timeparse import iso_text, parse_iso_local
from delayscope.schemas import EVENT_COLUMNS, MESSAGE_JSON_SCHEMA, MESSAGE_KEYS

# Quarantine reasons, in the order the checks are applied.
REASONS = ["malformed_json", "bad_ts", "missing_route", "bad_delay"]

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _json_type(v: Column) -> Column:
    """Type name of a variant value (STRING, BIGINT, DOUBLE, VOID...), null if absent."""
    return F.schema_of_variant(v)


def _one_value(text: Column) -> Column:
    """False for an object followed by more members, which an object around it would take in.

    In an array the same text can't be parsed. Only texts where a member
    follows a closing brace are looked at again.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(",1]")), "array<variant>")
    return F.when(text.rlike(r'\}\s*,\s*"'), F.coalesce(F.size(items) == 2, F.lit(False))).otherwise(True)


def parse_messages(raw: DataFrame) -> DataFrame:
    """Parse ``msg_value`` and derive typed event columns plus a ``reason``.

    ``reason`` is null for a valid message. Rows are neither removed nor
    de-duplicated here, so the same plan serves batch and streaming inputs.
    The JSON is parsed once per row inside a generator: a later filter on
    the derived columns cannot be pushed below it, which would otherwise
    repeat the parse in every predicate that refers to a field.
    """
    # The parser stops at the end of the first value. Inside a wrapper the text
    # must be followed by the wrapper's own end, so nothing can come after it.
    wrapped = F.from_json(F.concat(F.lit('{"m":'), F.col("msg_value"), F.lit(',"end":1}')),
                          f"m struct<{MESSAGE_JSON_SCHEMA}>, end int", {"allowSingleQuotes": "false"})
    once = raw.select("*", F.inline(F.array(wrapped)))
    whole = F.col("m").isNotNull() & F.col("end").eqNullSafe(1) & _one_value(F.col("msg_value"))
    once = once.select(*raw.columns, *[F.col("m")[k].alias(f"_v_{k}") for k in MESSAGE_KEYS],
                       whole.alias("_v_whole"))
    ts_v, route_v, delay_v = F.col("_v_ts"), F.col("_v_route"), F.col("_v_delay_min")
    # A second generator reads every field out of its variant exactly once.
    fields = F.struct(
        (~F.col("_v_whole")).alias("_malformed"),
        F.when(_json_type(ts_v) == "STRING", F.variant_get(ts_v, "$", "string")).alias("_ts_text"),
        F.when(_json_type(route_v) == "STRING", F.variant_get(route_v, "$", "string")).alias("route"),
        F.try_variant_get(F.col("_v_station"), "$", "string").alias("station"),
        F.when(_json_type(delay_v).rlike(_NUMERIC_TYPES), F.try_variant_get(delay_v, "$", "double")).alias("delay_min"),
        F.coalesce(F.try_variant_get(F.col("_v_weather"), "$", "string"), F.lit("unknown")).alias("weather"),
        F.try_variant_get(F.col("_v_event"), "$", "string").alias("event"),
        F.coalesce(F.try_variant_get(F.col("_v_injected"), "$", "boolean"), F.lit(False)).alias("injected"),
        F.try_variant_get(F.col("_v_produced_at_ms"), "$", "double").alias("produced_at_ms"),
    )
    read = once.select(*raw.columns, F.inline(F.array(fields)))
    typed = read.withColumn("ts", parse_iso_local(F.col("_ts_text")))
    delay = F.col("delay_min")
    delay_ok = delay.isNotNull() & ~F.isnan(delay) & (F.abs(delay) != F.lit(float("inf")))
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed_json"))
        .when(F.col("ts").isNull(), F.lit("bad_ts"))
        .when(F.col("route").isNull(), F.lit("missing_route"))
        .when(~delay_ok, F.lit("bad_delay"))
    )
    return typed.select(*raw.columns, *[c for c in EVENT_COLUMNS if c != "msg_id"], reason.alias("reason"))


def valid_events(raw: DataFrame) -> DataFrame:
    """Valid messages as typed events, one row per landed row (copies kept).

    Copies of one message share ``msg_id``; operators that order by
    ``msg_id`` (the rolling detector) drop them as they pass, so no shuffle
    is spent on de-duplication there.
    """
    return parse_messages(raw).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def decode_messages(raw: DataFrame) -> DataFrame:
    """Valid messages as typed events, exactly one row per ``msg_id``."""
    return valid_events(raw).dropDuplicates(["msg_id"])


def quarantine_messages(raw: DataFrame) -> DataFrame:
    """Invalid messages with the first rule each breaks, one row per ``msg_id``."""
    return (
        parse_messages(raw)
        .where(F.col("reason").isNotNull())
        .select("msg_id", "msg_value", "reason")
        .dropDuplicates(["msg_id"])
    )


def dedupe_messages(raw: DataFrame) -> DataFrame:
    """One row per ``msg_id``: landing replays wrote identical rows twice.

    Rows with different ids stay apart even when the text is equal, since a
    message published twice is two messages. The job is idempotent.
    """
    return raw.select("msg_id", "msg_key", "msg_value", "broker_ts").dropDuplicates(["msg_id"])


def encode_events(events: DataFrame, id_column: str = "msg_id") -> DataFrame:
    """Encode events as JSON message text keyed by route, ready to publish.

    ``event`` is written as JSON null rather than left out, and ``ts`` is
    ISO text with a fraction only when the time has one, so decoding the
    text gives back exactly the event.
    """
    body = F.struct(
        iso_text(F.col("ts")).alias("ts"),
        F.col("route"),
        F.col("station"),
        F.col("delay_min"),
        F.col("weather"),
        F.col("event"),
        F.col("injected"),
        F.col("produced_at_ms"),
    )
    return events.select(
        F.col(id_column),
        F.col("route").alias("msg_key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("msg_value"),
    )
