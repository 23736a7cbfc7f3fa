"""The stored scored table, its benchmark run and the live dashboard, on rows made up for the tests."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from delayscope.plans import reports
from delayscope.plans.coverage import weather_gaps
from delayscope.plans.scored_table import append_scored_events, benchmark_run, reload_scored_table
from delayscope.schemas import SCORED_EVENTS
from delayscope.sources.committed_table import CommittedTable


def message(i: int, delay: object = 5.0, injected: bool = False, **other) -> tuple[int, str]:
    ts = datetime(2024, 1, 1) + timedelta(minutes=i)
    body = {"ts": ts.isoformat(), "route": "Line A", "station": f"S{i % 3}", "delay_min": delay,
            "injected": injected, "produced_at_ms": 1.0}
    return i, json.dumps(body | other)


@pytest.fixture
def messages(spark):
    rows = [message(i, 5.0 + i % 4) for i in range(40)]
    rows += [message(40, 90.0, True), message(41, 80.0), message(42, 6.0, True), message(43, "late"), (44, "{"), rows[0]]
    return spark.createDataFrame(rows, "msg_id long, msg_value string")


@pytest.fixture
def table(spark, tmp_path):
    return CommittedTable(spark, str(tmp_path / "scored"), SCORED_EVENTS)


def stored(spark, ids, **values):
    row = {f.name: None for f in SCORED_EVENTS} | {"zscore": 0.0, "is_anomaly": False} | values
    return spark.createDataFrame([tuple((row | {"id": i}).values()) for i in ids], SCORED_EVENTS)


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_readers_see_whole_states_only(spark, table):
    assert ids(table.read()) == []
    table.append(stored(spark, [1, 2]))
    before = table.read()
    table.replace(before.where("id = 2"))  # from the table's own rows
    table.append(stored(spark, [3]))
    assert (ids(before), ids(table.read())) == ([1, 2], [2, 3])
    table.clear()
    assert ids(table.read()) == [] and ids(before) == [1, 2]


def test_a_write_that_fails_leaves_the_last_state(spark, table):
    table.append(stored(spark, [1]))
    broken = stored(spark, [2]).withColumn("station", F.raise_error(F.lit("stopped half way")).cast("string"))
    with pytest.raises(Exception, match="stopped half way"):
        table.replace(broken)
    assert ids(table.read()) == [1]


def test_two_writers_lose_no_rows(spark, table):
    other = CommittedTable(spark, table.path, SCORED_EVENTS)
    seen = table._state
    table.append(stored(spark, [1]))

    def state_then_other_commit():  # the other writer commits between reading the state and the commit
        found = seen()
        table._state = seen
        other.append(stored(spark, [2]))
        return found

    table._state = state_then_other_commit
    table.append(stored(spark, [3]))
    assert ids(table.read()) == [1, 2, 3]


def test_benchmark_run_reports_fresh_rows_only(spark, table, messages, tmp_path):
    table.append(stored(spark, range(900, 950), is_anomaly=True))
    got = benchmark_run(messages, table, str(tmp_path / "topic")).first()
    assert (got.total, got.events) == (43, 43)  # each valid message once
    assert (got.tp, got.fp, got.fn) == (1, 1, 1) and (got.precision, got.recall) == (0.5, 0.5)
    assert 0 <= got.p50 <= got.p95 <= 1000 * got.seconds
    assert got.events_per_sec == got.events / got.seconds

    nothing = benchmark_run(messages.limit(0), table, str(tmp_path / "none")).first()
    assert tuple(nothing) == (0, 0, None, None, None, None, 0, 0, 0, 0.0, 0.0)


def test_reports_read_the_table_after_a_reload_and_an_append(spark, table, messages):
    table.append(stored(spark, [7], station="old"))
    reload_scored_table(messages, table)
    append_scored_events(messages.where("msg_id < 3"), table)
    rows = table.read()
    assert rows.count() == 46 and rows.select("id").distinct().count() == 46
    coords = spark.createDataFrame([(f"S{i}", 1.0, 2.0) for i in range(3)] + [("old", 0.0, 0.0)],
                                   "station string, lat double, lon double")
    hotspots = {r.station: (r.events, r.anomalies) for r in reports.station_hotspots(rows, coords).collect()}
    assert hotspots == {"S0": (16, 0), "S1": (15, 1), "S2": (15, 1)}


def report_rows(df):
    return {(r.report, r.position, r.body) for r in df.collect()}


def test_a_skipped_hour_counts_only_if_an_event_carries_it(spark):
    lookup = spark.createDataFrame([("2024-03-10T01",)], "hour_key string")

    def gaps(*times):
        events = spark.createDataFrame([(datetime.fromisoformat(t),) for t in times], "ts timestamp_ntz")
        return {tuple(r) for r in weather_gaps(events, lookup).collect()}

    assert gaps("2024-03-10T01:10", "2024-03-10T03:10") == {("2024-03-10T03", 1)}
    assert gaps("2024-03-10T01:10", "2024-03-10T02:30") == {("2024-03-10T02", 1)}
