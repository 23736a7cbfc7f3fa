"""Inputs that must neither be lost nor let through: late messages, odd JSON, special numbers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from delayscope.plans.evaluation import exact_percentiles
from delayscope.plans import evaluation, jobs
from delayscope.schemas import RAW_MESSAGES
from delayscope.sources.messages import parse_messages
from delayscope.streaming.live import read_published

# Made-up event.
GOOD = '{"ts":"2024-01-05T07:10:00","route":"Line A","station":"X","delay_min":%s}'


@pytest.mark.parametrize("text, reason", [
    (GOOD % 4, None), (" " + GOOD % 4 + "\n", None), (GOOD % '4,"more":{"a":1},"b":"c"', None),
    (GOOD % "NaN", "bad_delay"), (GOOD % '"4"', "bad_delay"), (GOOD % 4 + " junk", "malformed_json"),
    (GOOD % 4 + GOOD % 5, "malformed_json"), ((GOOD % 4).replace('"', "'"), "malformed_json"),
    (GOOD % 4 + ',"m":' + GOOD % 5, "malformed_json"), (GOOD % 4 + ',"x":1', "malformed_json"),
    ("", "malformed_json"), ("  ", "malformed_json"), ("[]", "malformed_json"),
    ("null", "malformed_json"), ((GOOD % 4)[:-9], "malformed_json"), ("{}", "bad_ts")])
def test_a_message_is_one_json_object(spark, text, reason):
    raw = spark.createDataFrame([(1, "k", text, dt.datetime(2024, 1, 5))], RAW_MESSAGES)
    assert parse_messages(raw).first()["reason"] == reason


def _land(spark, folder, rows):
    for k, (msg_id, hours) in enumerate(rows):
        at = dt.datetime(2024, 1, 5, 12) - dt.timedelta(hours=hours)
        spark.createDataFrame([(msg_id, "k", GOOD % k, at)], RAW_MESSAGES).coalesce(1).write.mode(
            "append").parquet(folder)


def test_published_results_of_earlier_triggers(spark, tmp_path):
    for epoch in (0, 1):
        spark.range(epoch + 1).write.parquet(f"{tmp_path}/epoch={epoch}")
    assert read_published(spark, str(tmp_path)).count() == 2
    assert read_published(spark, str(tmp_path), before=1).count() == 1
    assert read_published(spark, str(tmp_path), before=0) is None


@pytest.mark.parametrize("limit", [10, 50_000])
def test_percentiles_with_infinite_values_and_nan(spark, monkeypatch, limit):
    monkeypatch.setattr(evaluation, "SELECTION_CANDIDATES", limit)
    values = [-math.inf] + [float(i) for i in range(96)] + [math.inf, math.nan, math.nan]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    low, middle, high, top = exact_percentiles(table, "x", [0.0, 0.5, 96.5 / 99, 1.0])
    assert (low, middle, high) == (-math.inf, 48.5, math.inf) and math.isnan(top)


def test_a_calendar_that_was_never_written_has_no_days(spark, tmp_path):
    assert jobs.calendar_lookup_load(spark, str(tmp_path)).count() == 0
