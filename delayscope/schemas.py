"""Declared schemas of the tables the jobs read and write. Nothing is inferred."""

from pyspark.sql import types as T

# Raw message table as landed from the broker.
RAW_MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), False),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType(), False),
        T.StructField("broker_ts", T.TimestampType(), False),
    ]
)

# Records of a topic with several partitions. Offsets repeat across partitions.
TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType(), False),
        T.StructField("topic_offset", T.LongType(), False),
        T.StructField("msg_value", T.StringType()),
    ]
)

# Keys of one event message. Every value is parsed as a variant so that the
# JSON type of each key can be checked before its value is used.
MESSAGE_KEYS = ["ts", "route", "station", "delay_min", "weather", "event", "injected", "produced_at_ms"]
MESSAGE_JSON_SCHEMA = ", ".join(f"{k}: variant" for k in MESSAGE_KEYS)

# A decoded, valid event.
EVENT_COLUMNS = ["msg_id", "ts", "route", "station", "delay_min", "weather", "event", "injected", "produced_at_ms"]
EVENTS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("route", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("delay_min", T.DoubleType()),
        T.StructField("weather", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("injected", T.BooleanType()),
        T.StructField("produced_at_ms", T.DoubleType()),
    ]
)

# The stored scored-event table.
SCORED_COLUMNS = [
    "id", "ts", "route", "station", "delay_min", "weather", "event", "zscore",
    "is_anomaly", "injected", "latency_ms", "produced_at_ms", "scored_at_ms",
]
SCORED_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("route", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("delay_min", T.DoubleType()),
        T.StructField("weather", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("zscore", T.DoubleType(), False),
        T.StructField("is_anomaly", T.BooleanType(), False),
        T.StructField("injected", T.BooleanType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("produced_at_ms", T.DoubleType()),
        T.StructField("scored_at_ms", T.DoubleType()),
    ]
)

# Columns of a rolling-scored message row.
ROLLING_COLUMNS = [
    "msg_id", "ts", "route", "station", "delay_min", "weather", "event", "injected", "zscore", "is_anomaly",
]

# Delay-log export rows, every field as text.
DELAY_LOG_REQUIRED = ["log_row", "source_file", "log_date", "log_time", "line", "station", "min_delay"]

# Events built from the delay log.
LOG_EVENT_COLUMNS = ["log_row", "ts", "route", "station", "delay_min", "weather", "event", "injected"]
