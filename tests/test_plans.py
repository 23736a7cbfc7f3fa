"""Plan shape: pushed-down scans, broadcast lookups, top-k, and where Python runs."""

from delayscope.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hotspots_aggregates_before_a_broadcast_join(spark, small):
    p = plan(jobs.hotspots(spark, small))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "partial_count" in p
    assert "ReadSchema: struct<station:string,delay_min:double,is_anomaly:boolean>" in p


def test_recent_anomalies_is_a_top_k_with_pushed_filter(spark, small):
    p = plan(jobs.recent_anomalies(spark, small))
    assert "TakeOrderedAndProject" in p
    assert "PushedFilters: [IsNotNull(is_anomaly), EqualTo(is_anomaly,true)]" in p


def test_enrichment_broadcasts_lookups(spark, small):
    p = plan(jobs.context_risk_score(spark, small))
    assert p.count("BroadcastHashJoin") >= 3
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_only_the_detector_runs_python(spark, small):
    assert "MapInPandas" in plan(jobs.rolling_zscore(spark, small))
    for name in ("message_decode", "batch_zscore", "weather_lookup_refresh", "late_arrivals"):
        p = plan(getattr(jobs, name)(spark, small))
        assert "MapInPandas" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_small_lookup_takes_no_task_per_shuffle_partition(spark):
    from delayscope.config import broadcast_if_small

    lookup = spark.range(20).repartition(50, "id")
    read = broadcast_if_small(lookup)
    assert read.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in read.collect()) == list(range(20))
