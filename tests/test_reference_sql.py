"""Every job that has reference SQL returns what the SQL states, on small and odd tables."""

import pytest

from compare import compare, duck
from delayscope.plans import jobs
from delayscope.plans.sql import available, reference_sql

ORDERED = {"hotspots", "hourly_patterns", "top_stations", "recent_anomalies"}


@pytest.mark.parametrize("name", available())
def test_small_tables(spark, small, name):
    con = duck(small)
    df = getattr(jobs, name)(spark, small)
    assert compare(df, con, reference_sql(name), ordered=name in ORDERED, rel=1e-9) == []


@pytest.mark.parametrize("name", available())
def test_odd_tables(spark, odd, name):
    con = duck(odd)
    df = getattr(jobs, name)(spark, odd)
    assert compare(df, con, reference_sql(name), ordered=name in ORDERED, rel=1e-9) == []
