"""Checks for jobs whose result SQL cannot state: publishing and approximate percentiles."""

import bisect

from pyspark.sql import functions as F

from delayscope.plans import jobs
from delayscope.sources.messages import decode_messages


def test_published_messages_decode_back_to_the_import(spark, odd):
    published = jobs.delay_log_publish(spark, odd)
    imported = jobs.delay_log_import(spark, odd)
    assert published.count() == imported.count()
    assert published.where(F.col("msg_key").isNull()).count() == 0
    as_raw = published.select(F.col("log_row").alias("msg_id"), "msg_key", "msg_value",
                              F.current_timestamp().alias("broker_ts"))
    decoded = decode_messages(as_raw)
    assert decoded.where(F.col("produced_at_ms").isNull()).count() == 0
    cols = ["log_row", "ts", "route", "station", "delay_min", "weather", "event", "injected"]
    back = decoded.withColumnRenamed("msg_id", "log_row").select(*cols)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, imported.select(*cols).collect()))
    keys = published.join(imported, "log_row").where(F.col("msg_key") != F.col("route")).count()
    assert keys == 0


def test_approximate_percentiles_are_actual_values_within_rank_error(spark, medium):
    got = jobs.latency_percentiles_approx(spark, medium).first()
    values = sorted(r[0] for r in spark.read.parquet(f"{medium}/scored_events.parquet")
                    .where(F.col("latency_ms").isNotNull()).select("latency_ms").collect())
    n = len(values)
    for q, v in ((0.5, got.p50), (0.95, got.p95)):
        lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
        assert lo < hi, "not an actual latency value"
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
