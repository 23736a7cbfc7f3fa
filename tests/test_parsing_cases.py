"""Parsing and classification rules on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delayscope.functions.context import weather_category
from delayscope.functions.timeparse import hour_key
from delayscope.sources.calendar import calendar_lookup, calendar_rejects
from delayscope.sources.messages import decode_messages, encode_events, parse_messages, quarantine_messages
from delayscope.sources.weather import flatten_archive, weather_lookup

LOG_SCHEMA = ("log_row long, source_file string, log_date string, log_time string, line string, "
              "station string, min_delay string")


def log_rows(spark, cases):
    rows = [(i, "f.csv", d, t, line, "KING STATION", m) for i, (d, t, line, m) in enumerate(cases)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.mark.parametrize("snow,precip,code,want", [
    (0.1, 2.0, 61, "snow"), (0.0, 0.0, 85, "snow"), (0.0, 0.1, 0, "rain"),
    (0.0, 0.0, 95, "rain"), (0.0, 0.0, 66, "clear"), (None, None, None, "clear"),
])
def test_weather_classification(spark, snow, precip, code, want):
    df = spark.createDataFrame([(snow, precip, code)], "s double, p double, c int")
    assert df.select(weather_category(F.col("s"), F.col("p"), F.col("c"))).first()[0] == want


def test_archive_flatten_and_lookup(spark):
    # Made-up archive responses: overlapping fetches, a repeated hour, uneven arrays.
    hourly = "struct<time:array<string>,snowfall:array<double>,precipitation:array<double>,weather_code:array<int>>"
    rows = [
        (1, dt.datetime(2024, 1, 2), {"time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T01:00"],
                                      "snowfall": [0.0, None, 0.0], "precipitation": [0.0, 0.0, 1.0],
                                      "weather_code": [0, 0, 0]}),
        (2, dt.datetime(2024, 1, 3), {"time": ["2024-01-01T00:00", "2024-01-01T02:00"],
                                      "snowfall": [1.0], "precipitation": [0.0, 0.0], "weather_code": [0, 0]}),
        (3, dt.datetime(2024, 1, 1), {"time": None, "snowfall": [1.0], "precipitation": [1.0], "weather_code": [1]}),
    ]
    df = spark.createDataFrame(rows, f"fetch_id long, fetched_at timestamp, hourly {hourly}")
    flat = flatten_archive(df).orderBy("fetch_id", "pos").collect()
    assert [(r.fetch_id, r.pos) for r in flat] == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert flat[1].snowfall is None
    lk = {r.hour_key: (r.category, r.fetch_id) for r in weather_lookup(df).collect()}
    # Hour 00 comes from the later fetch 2 (snow); hour 01 repeats in fetch 1 and the last entry wins.
    assert lk == {"2024-01-01T00": ("snow", 2), "2024-01-01T01": ("rain", 1)}


def test_calendar_keys(spark):
    df = spark.createDataFrame([("2024-01-01", "A"), ("2024-3-23", "B"), ("2024-02-30", "C"), ("2024-01-02", None)],
                               "day_key string, event_name string")
    assert [(r.day, r.event_name) for r in calendar_lookup(df).collect()] == [(dt.date(2024, 1, 1), "A")]
    assert sorted(r.day_key for r in calendar_rejects(df).collect()) == ["2024-01-02", "2024-02-30", "2024-3-23"]


# Made-up event messages for the test: valid ones and one per rejection rule.
MESSAGES = [
    (1, '{"ts": "2024-01-01T07:00:00", "route": "R", "station": "S", "delay_min": 3.5, "weather": "snow", '
        '"event": "Holiday", "injected": true, "produced_at_ms": 10.0}'),
    (2, '{"ts": "2024-01-01T07:00:00.25", "route": "R", "station": "S", "delay_min": 3, "event": null}'),
    (3, '{"ts": "2024-01-01T07:00:00", "route": "R", "delay_min": 3.5, "extra": [1, 2]}'),
    (4, '{"ts": "2024-01-01T07:00:00", "route": "R", "delay_min": 3.5, "weather": null, "injected": null}'),
    (5, '{"ts": "2024-01-01T07:0'),
    (6, '[1, 2]'),
    (7, '{"ts": "yesterday", "route": "R", "delay_min": 1.0}'),
    (8, '{"ts": "", "route": "R", "delay_min": 1.0}'),
    (9, '{"ts": "2024-02-30T07:00:00", "route": "R", "delay_min": 1.0}'),
    (10, '{"ts": "2024-01-01T07:00:00", "delay_min": 1.0}'),
    (11, '{"ts": "2024-01-01T07:00:00", "route": 7, "delay_min": 1.0}'),
    (12, '{"ts": "2024-01-01T07:00:00", "route": "R", "delay_min": "7.7"}'),
    (13, '{"ts": "2024-01-01T07:00:00", "route": "R", "delay_min": NaN}'),
    (14, '{"ts": "2024-01-01T07:00:00", "route": "R", "delay_min": null}'),
    (15, '{"ts": "2024-01-01T07:00:00", "route": "R"}'),
    (16, '{"ts": 20240101, "route": "R", "delay_min": 1.0}'),
    (17, '{"ts": "2024-01-01T07:00:00.1234567", "route": "R", "delay_min": 1.0}'),
    (1, '{"ts": "2024-01-01T07:00:00", "route": "R", "station": "S", "delay_min": 3.5, "weather": "snow", '
        '"event": "Holiday", "injected": true, "produced_at_ms": 10.0}'),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, "R", v, dt.datetime(2024, 1, 1)) for i, v in MESSAGES]
    return spark.createDataFrame(rows, "msg_id long, msg_key string, msg_value string, broker_ts timestamp")


def test_decode_keeps_valid_once(raw):
    got = {r.msg_id: r for r in decode_messages(raw).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].weather == "snow" and got[1].event == "Holiday" and got[1].injected is True
    assert got[2].ts == dt.datetime(2024, 1, 1, 7, 0, 0, 250000) and got[2].delay_min == 3.0
    assert got[3].station is None and got[3].weather == "unknown" and got[3].event is None
    assert got[4].weather == "unknown" and got[4].injected is False and got[4].produced_at_ms is None


def test_quarantine_first_reason(raw):
    got = {r.msg_id: r.reason for r in quarantine_messages(raw).collect()}
    assert got == {5: "malformed_json", 6: "malformed_json", 7: "bad_ts", 8: "bad_ts", 9: "bad_ts",
                   10: "missing_route", 11: "missing_route", 12: "bad_delay", 13: "bad_delay",
                   14: "bad_delay", 15: "bad_delay", 16: "bad_ts", 17: "bad_ts"}


def test_every_message_in_exactly_one_output(raw):
    parsed = parse_messages(raw).select("msg_id", "reason").distinct().collect()
    assert len({r.msg_id for r in parsed}) == len({i for i, _ in MESSAGES})


def test_encode_round_trip(spark, raw):
    decoded = decode_messages(raw)
    encoded = encode_events(decoded)
    assert all('"event":' in r.msg_value for r in encoded.collect())
    back = decode_messages(encoded.withColumn("broker_ts", F.current_timestamp()))
    a = sorted(decoded.collect())
    b = sorted(back.collect())
    assert a == b


@pytest.mark.parametrize("ts, want", [
    ("2026-03-29 02:30:00", "2026-03-29T02"), ("0999-12-31 23:59:59.5", "0999-12-31T23"),
    ("+12026-03-09 07:00:00", "12026-03-09T07"), (None, None),
])
def test_hour_key(spark, ts, want):
    row = spark.range(1).select(hour_key(F.lit(ts).cast("timestamp_ntz")).alias("key")).first()
    assert row.key == want
