"""Continuously refreshed reports over the scored table read as a stream.

Counting reports are streaming aggregations in complete mode; their state
is one row per group (station) or a single row. After every trigger the
finished report (coordinates joined, values rounded) is published to its
own ``epoch=N`` folder, so readers always find a whole result. The latest
anomalies feed keeps only the current top rows: each trigger merges the
batch's anomalies with the last published feed.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.numeric import confusion_aggs, precision_recall
from delayscope.plans import reports
from delayscope.streaming.triggers import raise_if_failed, start_available


def _latest_epoch(spark: SparkSession, out: str, before: int | None = None) -> int | None:
    from delayscope.streaming.landing import _hadoop_fs

    path, fs = _hadoop_fs(spark, out)
    if not fs.exists(path):
        return None
    epochs = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(path)
              if s.getPath().getName().startswith("epoch=")]
    return max((e for e in epochs if before is None or e < before), default=None)


def read_published(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The most recently published result, or None before the first trigger.

    With ``before``, only results of earlier triggers count.
    """
    epoch = _latest_epoch(spark, out, before)
    return None if epoch is None else spark.read.parquet(f"{out}/epoch={epoch}")


def _publish(finish: Callable[[DataFrame], DataFrame], out: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{out}/epoch={batch_id}")
    return process


def _publish_first(report: DataFrame, out: str) -> None:
    """Publish the report of an empty table unless there is one already."""
    if _latest_epoch(report.sparkSession, out) is None:
        report.write.parquet(f"{out}/epoch=-1")


def _run_complete(scored: DataFrame, count, finish, out: str, checkpoint: str) -> None:
    """Keep ``finish(count(rows))`` published for all rows of the stream so far."""
    _publish_first(finish(count(scored.sparkSession.createDataFrame([], scored.schema))), out)
    q = start_available(scored.sparkSession, count(scored).writeStream.outputMode("complete")
                        .foreachBatch(_publish(finish, out)), checkpoint)
    q.awaitTermination()
    raise_if_failed(q)


def run_live_overall(scored: DataFrame, out: str, checkpoint: str) -> None:
    _run_complete(scored, reports.overall_counts, reports.finish_overall, out, checkpoint)


def run_live_hotspots(scored: DataFrame, coords: DataFrame, out: str, checkpoint: str) -> None:
    _run_complete(scored, reports.hotspot_counts, lambda b: reports.finish_hotspots(b, coords), out, checkpoint)


def run_live_quality(scored: DataFrame, out: str, checkpoint: str) -> None:
    def count(rows: DataFrame) -> DataFrame:
        return rows.agg(*confusion_aggs(F.col("is_anomaly"), F.col("injected")))

    _run_complete(scored, count, lambda b: b.select("tp", "fp", "fn", *precision_recall()), out, checkpoint)


def run_live_recent(scored: DataFrame, out: str, checkpoint: str, n: int = reports.RECENT_LIMIT) -> None:
    spark = scored.sparkSession
    cols = ["id", "ts", "route", "station", "delay_min", "zscore", "is_anomaly"]

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("is_anomaly")).select(*cols)
        # A trigger that is run again after a crash must not read what it is about to replace.
        prev = read_published(spark, out, before=batch_id)
        merged = fresh if prev is None else fresh.unionByName(prev.select(*cols))
        top = merged.orderBy(F.desc_nulls_first("ts"), F.desc("id")).limit(n)
        top.write.mode("overwrite").parquet(f"{out}/epoch={batch_id}")

    _publish_first(spark.createDataFrame([], scored.schema).select(*cols), out)
    q = start_available(spark, scored.writeStream.foreachBatch(process), checkpoint)
    q.awaitTermination()
    raise_if_failed(q)
