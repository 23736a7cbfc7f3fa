"""The reports on an eight-row scored table built here (Gamma has no coordinates)."""

import datetime as dt

import pytest

from delayscope.plans import evaluation, reports

COLS = ("id long, ts timestamp_ntz, route string, station string, delay_min double, weather string, "
        "event string, zscore double, is_anomaly boolean, injected boolean, latency_ms double, "
        "produced_at_ms double, scored_at_ms double")

# Made-up scored rows for the test.
ROWS = [
    (1, dt.datetime(2024, 1, 1, 7, 0), "L1", "Alpha", 2.0, "snow", "Holiday", -1.0, False, False, 10.0),
    (2, dt.datetime(2024, 1, 1, 7, 30), "L1", "Alpha", 40.0, "snow", "Holiday", 37.0, True, True, 20.0),
    (3, dt.datetime(2024, 1, 1, 8, 0), "L2", "Alpha", 30.0, "rain", "Holiday", 27.0, True, True, 30.0),
    (4, dt.datetime(2024, 1, 2, 7, 10), "L1", "Alpha", 1.0, "clear", None, -2.0, False, False, 40.0),
    (5, dt.datetime(2024, 1, 2, 8, 20), "L2", "Beta", 7.0, "clear", None, 4.0, True, False, 50.0),
    (6, dt.datetime(2024, 1, 2, 12, 0), "L2", "Beta", 25.0, "clear", None, 0.0, False, True, 60.0),
    (7, dt.datetime(2024, 1, 2, 12, 30), "L2", "Beta", 3.0, "rain", None, 0.0, False, False, 70.0),
    (8, dt.datetime(2024, 1, 2, 12, 45), "L1", "Gamma", 50.0, "unknown", None, 47.0, True, True, 84.0),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [r + (1000.0 * r[0], 1000.0 * r[0] + r[10]) for r in ROWS]
    return spark.createDataFrame(rows, COLS)


@pytest.fixture(scope="module")
def coords(spark):
    return spark.createDataFrame([("Alpha", 1.0, 2.0), ("Beta", 3.0, 4.0)], "station string, lat double, lon double")


def test_hotspots(scored, coords):
    got = [tuple(r)[:5] for r in reports.station_hotspots(scored, coords).collect()]
    assert got == [("Alpha", 4, 2, 50.0, 18.3), ("Beta", 3, 1, 33.3, 11.7)]


def test_hourly_patterns(scored):
    assert [tuple(r) for r in reports.hourly_patterns(scored).collect()] == [(7, 1, 14.3), (8, 2, 18.5), (12, 1, 26.0)]


def test_weather_and_event_day(scored):
    assert [tuple(r) for r in reports.weather_impact(scored).collect()] == [
        ("unknown", 1, 1, 100.0), ("rain", 2, 1, 50.0), ("snow", 2, 1, 50.0), ("clear", 3, 1, 33.3)]
    assert [tuple(r) for r in reports.event_day_impact(scored).collect()] == [
        ("Holiday", 3, 2, 66.7), ("Regular day", 5, 2, 40.0)]


def test_overall_stats(spark, scored):
    assert tuple(reports.overall_stats(scored).first()) == (8, 4, 46.0)
    assert tuple(reports.overall_stats(scored.limit(0)).first()) == (0, 0, None)


def test_latency_and_quality(spark, scored):
    assert tuple(evaluation.latency_percentiles(scored).first()) == pytest.approx((45.0, 79.1))
    q = evaluation.detection_quality(scored).first()
    assert (q.tp, q.fp, q.fn, q.precision, q.recall) == (3, 1, 1, 0.75, 0.75)
    e = evaluation.detection_quality(scored.limit(0)).first()
    assert (e.tp, e.fp, e.fn, e.precision, e.recall) == (0, 0, 0, 0.0, 0.0)


def test_recent_and_severity(scored, coords):
    assert [r.id for r in reports.recent_anomalies(scored).collect()] == [8, 5, 3, 2]
    sev = {r.station: (r.radius, r.hue) for r in reports.hotspot_severity(reports.station_hotspots(scored, coords)).collect()}
    assert sev["Alpha"] == pytest.approx((30.0, 0.0))
    assert sev["Beta"] == pytest.approx((19.0, 40.08))


def test_exact_percentiles_by_selection(spark, monkeypatch):
    import numpy as np

    # Force several narrowing rounds on made-up values with heavy repeats.
    monkeypatch.setattr(evaluation, "SELECTION_CANDIDATES", 50)
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(300, 90, 3000), np.full(2000, 250.0), rng.exponential(900, 500), [-5.0]])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "latency_ms double")
    got = evaluation.exact_percentiles(df, "latency_ms", [0.5, 0.95, 0.0, 1.0])
    want = [float(np.percentile(vals, q * 100)) for q in (0.5, 0.95, 0.0, 1.0)]
    assert got == pytest.approx(want, rel=1e-12)
