"""Delay-log files, spelling of stations, dashboard reports and context repair, on made-up rows."""

import datetime as dt
import json

from delayscope.config import work_dir
from delayscope.plans import reports
from delayscope.plans.scored_table import repair_context
from delayscope.schemas import SCORED_EVENTS
from delayscope.sources.tables import read_replaced, replace_table


def test_spelling_of_stations(spark):
    events = [("KING  Station", True, 4.0), (" king", False, 2.0), ("Café", False, 1.0), ("Station", False, 3.0),
              ("Kings", False, 9.0), (None, False, 9.0), ("  ", False, 9.0)]
    coords = [("King Station", 1.0, 2.0), ("King", 3.0, 4.0), ("CAFÉ", 5.0, 6.0), ("station", 7.0, 8.0)]
    report, unmatched = reports.hotspots_by_plain_name(
        spark.createDataFrame(events, "station string, is_anomaly boolean, delay_min double"),
        spark.createDataFrame(coords, "station string, lat double, lon double"))
    assert [tuple(r) for r in report.collect()] == [
        ("King", 2, 1, 50.0, 3.0, 3.0, 4.0), ("CAFÉ", 1, 0, 0.0, 1.0, 5.0, 6.0),
        ("station", 1, 0, 0.0, 3.0, 7.0, 8.0)]
    assert {(r.station, r.events) for r in unmatched.collect()} == {("Kings", 1), (None, 1), ("  ", 1)}


def _scored(spark, rows):
    return spark.createDataFrame([(i, ts, "R", "King", delay, weather, event, 4.0, True, False, 1.5, None, None)
                                  for i, ts, delay, weather, event in rows], SCORED_EVENTS)


def test_dashboard_reports(spark):
    coords = spark.createDataFrame([("King", 1.0, 2.0)], "station string, lat double, lon double")
    scored = _scored(spark, [(1, dt.datetime(2024, 1, 5, 7, 5, 1, 500000), float("nan"), None, "Fair"),
                             (2, None, 2.0, "rain", None)])
    got = {(r.report, r.position): json.loads(r.body) for r in reports.dashboard_reports(scored, coords).collect()}
    assert got["stats", 1] == {"total": 2, "anomalies": 2, "avg_latency_ms": 2.0}
    assert got["recent", 1]["ts"] is None and got["recent", 2]["ts"] == "2024-01-05T07:05:01.5"
    assert got["recent", 2]["delay_min"] is None
    assert got["events", 1]["event"] == "Fair" and got["events", 2]["event"] == "Regular day"
    empty = reports.dashboard_reports(scored.where("id < 0"), coords)
    assert [r.report for r in empty.collect()] == ["stats"]
    documents = {r.report: json.loads(r.document) for r in
                 reports.report_documents(reports.dashboard_reports(scored, coords)).collect()}
    assert [row["id"] for row in documents["recent"]] == [2, 1]


def test_context_repair_and_replaced_lookup(spark):
    path = work_dir(spark, "test")
    assert read_replaced(spark, path) is None
    kind = "hour_key string, category string"
    replace_table(spark.createDataFrame([("2024-01-05T08", "snow")], kind), path)
    replace_table(spark.createDataFrame([("2024-01-05T07", "rain")], kind), path)
    weather = read_replaced(spark, path)
    assert [tuple(r) for r in weather.collect()] == [("2024-01-05T07", "rain")]
    days = spark.createDataFrame([(dt.date(2024, 1, 5), "Fair")], "day date, event_name string")
    scored = _scored(spark, [(1, dt.datetime(2024, 1, 5, 7, 5), 1.0, "unknown", None),
                             (1, dt.datetime(2024, 1, 5, 8, 5), 1.0, "clear", "Old"), (3, None, 1.0, "clear", "Old")])
    once = repair_context(scored, weather, days)
    got = sorted((r.id, r.weather, r.event) for r in once.collect())
    assert got == [(1, "clear", "Fair"), (1, "rain", "Fair"), (3, "clear", "Old")]
    assert sorted(map(str, repair_context(once, weather, days).collect())) == sorted(map(str, once.collect()))
