"""All dashboard reports kept current by one stream over the scored table.

Each trigger counts its rows once for every way in which the reports group
them, and adds the counts to those of all earlier triggers. Counts and sums can
be added in any order, so neither the split into triggers nor the order of rows
matters. The reports are then finished from the counts and published together:
a reader sees a trigger's rows in all of them or in none.

The counts have a row for each station, hour, weather and event name, whatever
the number of events. They are stored under the trigger's number, and a trigger
that is run again after a stop starts from those of the one before it, so no row
is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.functions.numeric import count_true, round_half_up
from delayscope.plans import reports
from delayscope.sources.committed_table import CommittedTable
from delayscope.streaming.live import read_published
from delayscope.streaming.triggers import raise_if_failed, start_available

REPORT_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("position", T.IntegerType()),
                              T.StructField("body", T.StringType())])
_GROUPS = ["station", "hour", "weather", "event"]
_SUMS = ["events", "anomalies", "delay_sum", "delays", "latency_sum", "latencies"]
_RECENT = ["id", "ts", "route", "station", "delay_min", "zscore", "is_anomaly"]


def dashboard_counts(scored: DataFrame) -> DataFrame:
    """Rows, anomalies and the sums behind each mean, by station, hour, weather and event name, and in all.

    ``grouped`` names the column that a row is grouped by, as its value can be null.
    """
    rows = scored.select(
        "station", F.hour("ts").cast("int").alias("hour"), "weather",
        F.coalesce("event", F.lit(reports.REGULAR_DAY)).alias("event"), "is_anomaly", "delay_min", "latency_ms")
    counts = rows.groupingSets([*[[F.col(g)] for g in _GROUPS], []], *[F.col(g) for g in _GROUPS]).agg(
        # In the grouping id, a bit is 0 for the columns that are grouped by.
        F.element_at(F.create_map(*[F.lit(x) for i, g in enumerate(_GROUPS) for x in (15 - (8 >> i), g)],
                                  F.lit(15), F.lit("all")), F.grouping_id().cast("int")).alias("grouped"),
        F.count(F.lit(1)).alias("events"), count_true(F.col("is_anomaly")).alias("anomalies"),
        F.sum("delay_min").alias("delay_sum"), F.count("delay_min").alias("delays"),
        F.sum("latency_ms").alias("latency_sum"), F.count("latency_ms").alias("latencies"))
    return counts.select("grouped", *_GROUPS, *_SUMS)


def add_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """The counts of two sets of rows together."""
    return a.unionByName(b).groupBy("grouped", *_GROUPS).agg(*[F.sum(c).alias(c) for c in _SUMS])


def latest_anomalies(scored: DataFrame) -> DataFrame:
    """The unrounded rows behind the report of recent anomalies."""
    return (scored.where("is_anomaly").select(*_RECENT).orderBy(F.desc_nulls_first("ts"), F.desc("id"))
            .limit(reports.RECENT_LIMIT))


def reports_from_counts(counts: DataFrame, recent: DataFrame, coords: DataFrame) -> DataFrame:
    """The dashboard reports as (report, position, body), equal to those over the rows themselves."""
    def of(group: str) -> DataFrame:
        return counts.where(F.col("grouped") == group).withColumn(
            "_avg", F.col("delay_sum") / F.when(F.col("delays") > 0, F.col("delays")))

    latency = F.sum("latency_sum") / F.when(F.sum("latencies") > 0, F.sum("latencies"))
    return reports.report_rows({
        "hotspots": reports.finish_hotspots(of("station").select("station", "events", "anomalies", "_avg"), coords),
        "patterns": reports.finish_hourly(of("hour")),
        "weather": reports.finish_rates(of("weather"), "weather"),
        "events": reports.finish_rates(of("event"), "event"),
        "recent": recent.select("id", "ts", "route", "station", "delay_min",
                                round_half_up(F.col("zscore"), 2).alias("zscore")),
        "stats": reports.finish_overall(of("all").agg(
            F.coalesce(F.sum("events"), F.lit(0)).alias("total"),
            F.coalesce(F.sum("anomalies"), F.lit(0)).alias("anomalies"), latency.alias("_avg_latency"))),
    })


def run_live_dashboard(scored: DataFrame, coords: DataFrame, published: CommittedTable, state: str,
                       checkpoint: str) -> None:
    """Bring the reports up to date with everything available and stop; call again to go on.

    ``published`` holds the reports (``REPORT_SCHEMA``), ``state`` the counts.
    Before the first row the reports are those of an empty table.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        counts, recent = dashboard_counts(batch), latest_anomalies(batch)
        earlier = read_published(batch.sparkSession, f"{state}/counts", before=batch_id)
        if earlier is not None:
            counts = add_counts(counts, earlier)
            recent = latest_anomalies(recent.unionByName(
                read_published(batch.sparkSession, f"{state}/recent", before=batch_id)))
        stored = []
        for name, rows in (("recent", recent), ("counts", counts)):
            path = f"{state}/{name}/epoch={batch_id}"
            rows.coalesce(1).write.mode("overwrite").parquet(path)
            stored.append(batch.sparkSession.read.parquet(path))
        published.replace(reports_from_counts(stored[1], stored[0], coords).coalesce(1))

    if published.read().isEmpty():
        nothing = scored.sparkSession.createDataFrame([], scored.schema)
        published.replace(reports.dashboard_reports(nothing, coords).coalesce(1))
    query = start_available(scored.sparkSession, scored.writeStream.foreachBatch(process), checkpoint)
    query.awaitTermination()
    raise_if_failed(query)
