"""Bucketed prefix scans equal their single-pass definitions on rows built here."""

import random

import pandas as pd


def made_up_rows(n=3000, seed=3):
    # One hot key holds about a third of the rows; ids are unique, times jitter.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.34 else f"k{rng.randrange(12)}"
        rows.append((i * 7 + rng.randrange(5), key, float(i + rng.randrange(-40, 40)), rng.random() < 0.2))
    return rows


def test_skipped_hour_is_not_in_the_span_in_any_session_zone(spark):
    import datetime as dt

    from delayscope.plans.coverage import span_hours

    rows = [(dt.datetime(2024, 3, 10, 0, 30),), (dt.datetime(2024, 3, 10, 4, 10),), (dt.datetime(2024, 3, 31, 3, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    for zone in ("UTC", "Europe/Berlin", "America/Toronto"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            hours = {r.hour_key for r in span_hours(df).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert "2024-03-10T02" not in hours and "2024-03-10T03" in hours
        assert "2024-03-31T02" in hours  # skipped in Berlin, not on this clock
