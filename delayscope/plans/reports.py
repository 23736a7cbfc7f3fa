"""Reports over the scored-event table.

Every stored row counts, repeated rows included; anomalies are rows with
``is_anomaly`` true. Aggregates run as partial aggregation before the
shuffle, and dimension joins (coordinates, watch list) are applied to the
aggregated, station-sized result rather than to the events.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.config import broadcast_if_small, ship_package
from delayscope.functions.context import is_rush_hour
from delayscope.functions.numeric import count_true, percent_rate, round_half_up
from delayscope.functions.timeparse import iso_text
from delayscope.operators.enrich import with_watch_flag

REGULAR_DAY = "Regular day"
RECENT_LIMIT = 15
TOP_STATIONS = 10


def _counts(*extra):
    return [F.count(F.lit(1)).alias("events"), count_true(F.col("is_anomaly")).alias("anomalies"), *extra]


def hotspot_counts(scored: DataFrame) -> DataFrame:
    """Per station (null included): events, anomalies and mean delay."""
    return scored.groupBy("station").agg(*_counts(F.avg("delay_min").alias("_avg")))


def finish_hotspots(counts: DataFrame, coords: DataFrame) -> DataFrame:
    """Keep stations with coordinates, round rate and mean delay, order by anomalies."""
    located = counts.join(broadcast_if_small(coords.select("station", "lat", "lon")), "station", "inner")
    return located.select(
        "station", "events", "anomalies",
        percent_rate(F.col("anomalies"), F.col("events")).alias("rate"),
        round_half_up(F.col("_avg"), 1).alias("avg_delay"),
        "lat", "lon",
    ).orderBy(F.desc("anomalies"), F.asc("station"))


def station_hotspots(scored: DataFrame, coords: DataFrame) -> DataFrame:
    """Per station: events, anomalies, rate and mean delay, with coordinates.

    Stations without coordinates (and a null station) are dropped. Ordered
    by anomalies descending, then station. The join runs on the aggregated,
    station-sized rows.
    """
    return finish_hotspots(hotspot_counts(scored), coords)


def hotspot_severity(hotspots: DataFrame) -> DataFrame:
    """Marker radius by anomaly count and hue by rate, scaled to the largest values.

    The input is the hotspot report, one row per station with coordinates, so
    the window over all rows sees at most the coordinate table's size.
    """
    whole = Window.partitionBy()
    max_count = F.greatest(F.lit(1), F.max("anomalies").over(whole)).cast("double")
    max_rate = F.greatest(F.lit(1.0), F.max("rate").over(whole))
    return hotspots.select(
        "station", "anomalies", "rate",
        (F.lit(8.0) + F.lit(22.0) * F.col("anomalies") / max_count).alias("radius"),
        (F.lit(120.0) * (F.lit(1.0) - F.least(F.col("rate") / max_rate, F.lit(1.0)))).alias("hue"),
    )


def top_stations(hotspots: DataFrame, n: int = TOP_STATIONS) -> DataFrame:
    """The ``n`` stations with the most anomalies, numbered from 1.

    The top-n is taken first, so the numbering window sees ``n`` rows.
    """
    top = hotspots.orderBy(F.desc("anomalies"), F.asc("station")).limit(n)
    pos = F.row_number().over(Window.orderBy(F.desc("anomalies"), F.asc("station")))
    return top.select(pos.cast("int").alias("position"), "station", "anomalies", "rate", "avg_delay")


def route_station_hotspots(scored: DataFrame, stops: DataFrame) -> DataFrame:
    """Per (route, station) pair: events, anomalies, rate and mean delay.

    A station served by several routes is split by route, and ``on_route``
    tells whether the pair is in the network table. Pairs with a null route
    or station are left out.
    """
    agg = (scored.where(F.col("route").isNotNull() & F.col("station").isNotNull())
           .groupBy("route", "station").agg(*_counts(F.avg("delay_min").alias("_avg"))))
    pairs = broadcast_if_small(stops.select("route", "station").distinct().withColumn("_hit", F.lit(True)))
    return agg.join(pairs, ["route", "station"], "left").select(
        "route", "station", "events", "anomalies",
        percent_rate(F.col("anomalies"), F.col("events")).alias("rate"),
        round_half_up(F.col("_avg"), 1).alias("avg_delay"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("on_route"),
    ).orderBy(F.desc("anomalies"), "route", "station")


def unmapped_stations(scored: DataFrame, coords: DataFrame) -> DataFrame:
    """Stations the hotspot map drops for lack of coordinates, with their traffic."""
    agg = scored.groupBy("station").agg(*_counts())
    known = broadcast_if_small(coords.select("station").distinct())
    return agg.join(known, agg["station"] == known["station"], "left_anti").select("station", "events", "anomalies")


def hourly_patterns(scored: DataFrame) -> DataFrame:
    """Anomalies and mean delay per wall-clock hour; a null time is its own group."""
    return finish_hourly(
        scored.groupBy(F.hour("ts").cast("int").alias("hour"))
        .agg(count_true(F.col("is_anomaly")).alias("anomalies"), F.avg("delay_min").alias("_avg")))


def finish_hourly(counts: DataFrame) -> DataFrame:
    return (counts.select("hour", "anomalies", round_half_up(F.col("_avg"), 1).alias("avg_delay"))
            .orderBy(F.asc_nulls_last("hour")))


def _rate_report(scored: DataFrame, group_col, name: str) -> DataFrame:
    return finish_rates(scored.groupBy(group_col.alias(name)).agg(*_counts()), name)


def finish_rates(counts: DataFrame, name: str) -> DataFrame:
    return (counts.select(name, "events", "anomalies",
                          percent_rate(F.col("anomalies"), F.col("events")).alias("anomaly_pct"))
            .orderBy(F.desc("anomaly_pct"), F.asc(name)))


def weather_impact(scored: DataFrame) -> DataFrame:
    """Anomaly rate per weather category, unknown and null included, highest first."""
    return _rate_report(scored, F.col("weather"), "weather")


def event_day_impact(scored: DataFrame) -> DataFrame:
    """Anomaly rate per event name; all regular days (null event) form one group."""
    return _rate_report(scored, F.coalesce(F.col("event"), F.lit(REGULAR_DAY)), "event")


def overall_counts(scored: DataFrame) -> DataFrame:
    """Row count, anomalies and unrounded mean latency, one row."""
    return scored.agg(
        F.count(F.lit(1)).alias("total"),
        count_true(F.col("is_anomaly")).alias("anomalies"),
        F.avg("latency_ms").alias("_avg_latency"),
    )


def finish_overall(counts: DataFrame) -> DataFrame:
    return counts.select("total", "anomalies", round_half_up(F.col("_avg_latency"), 0).alias("avg_latency_ms"))


def overall_stats(scored: DataFrame) -> DataFrame:
    """Always one row: total rows, anomalies and mean latency rounded to a whole number."""
    return finish_overall(overall_counts(scored))


def recent_anomalies(scored: DataFrame, n: int = RECENT_LIMIT) -> DataFrame:
    """The ``n`` latest anomalies by event time; a null time sorts as latest, ties to the larger id."""
    return (
        scored.where(F.col("is_anomaly"))
        .orderBy(F.desc_nulls_first("ts"), F.desc("id"))
        .limit(n)
        .select("id", "ts", "route", "station", "delay_min", round_half_up(F.col("zscore"), 2).alias("zscore"))
    )


def hourly_weather_matrix(scored: DataFrame) -> DataFrame:
    """Anomaly rate for each (hour of day, weather) cell."""
    return scored.groupBy(F.hour("ts").cast("int").alias("hour"), F.col("weather")).agg(*_counts()).select(
        "hour", "weather", "events", "anomalies", percent_rate(F.col("anomalies"), F.col("events")).alias("rate")
    )


def watch_list_impact(scored: DataFrame, watch: DataFrame) -> DataFrame:
    """Anomaly rate at watch-list stations against all other stations."""
    per_station = scored.groupBy("station").agg(*_counts())
    flagged = with_watch_flag(per_station, watch)
    agg = flagged.groupBy("on_watch").agg(F.sum("events").cast("bigint").alias("events"),
                                          F.sum("anomalies").cast("bigint").alias("anomalies"))
    return agg.select("on_watch", "events", "anomalies",
                      percent_rate(F.col("anomalies"), F.col("events")).alias("rate"))


def rush_hour_impact(scored: DataFrame) -> DataFrame:
    """Anomaly rate and mean delay in rush hours against other hours; null time is its own group."""
    return scored.groupBy(is_rush_hour(F.col("ts")).alias("rush")).agg(
        *_counts(F.avg("delay_min").alias("avg_delay"))
    ).select("rush", "events", "anomalies", percent_rate(F.col("anomalies"), F.col("events")).alias("rate"),
             "avg_delay")


def route_daily_anomalies(scored: DataFrame) -> DataFrame:
    """Daily events, anomalies and mean delay per route, for trend charts."""
    return (
        scored.where(F.col("route").isNotNull() & F.col("ts").isNotNull())
        .groupBy("route", F.to_date("ts").alias("day"))
        .agg(*_counts(F.avg("delay_min").alias("avg_delay")))
        .select("route", "day", "events", "anomalies", "avg_delay")
    )


def anomalies_only(scored: DataFrame) -> DataFrame:
    """The anomalies-only slice of the scored table, all columns unchanged."""
    return scored.where(F.col("is_anomaly"))


def dedupe_scored_rows(scored: DataFrame) -> DataFrame:
    """Collapse rows stored twice by replays, keeping the first insert.

    Rows equal in every column but ``id`` (nulls equal) are one event; the
    smallest ``id`` is kept. Partial aggregation collapses copies before the
    shuffle, so a heavily repeated event does not become a hot key.
    """
    cols = [c for c in scored.columns if c != "id"]
    kept = scored.groupBy(*cols).agg(F.min("id").alias("id"))
    return kept.select(*scored.columns)


def _plain_name(name: str | None) -> str | None:
    words = unicodedata.normalize("NFC", name or "").lower().split()
    if len(words) > 1 and words[-1] == "station":
        words.pop()
    return " ".join(words) or None


def plain_station(name: Column) -> Column:
    """A station name without differences of case, spacing, Unicode form and a final "station".

    Blank names give null. Spark has no Unicode normalisation of its own.
    """
    return F.pandas_udf(lambda names: pd.Series([_plain_name(x) for x in names], dtype=object), "string")(name)


def hotspots_by_plain_name(scored: DataFrame, coords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The hotspot report for events whose station spelling differs from the map's.

    Also gives the stations that match none on the map, with their events. Of
    several map stations with one plain name the first by name takes the
    events. Names are compared after grouping, once for each spelling.
    """
    ship_package(scored.sparkSession)
    counts = scored.groupBy("station").agg(*_counts(F.sum("delay_min").alias("_sum"),
                                                    F.count("delay_min").alias("_n")))
    counts = counts.withColumn("_plain", plain_station(F.col("station")))
    places = (coords.withColumn("_plain", plain_station(F.col("station"))).where("_plain is not null")
              .groupBy("_plain").agg(F.min(F.struct("station", "lat", "lon")).alias("_place")))
    joined = counts.join(broadcast_if_small(places), "_plain", "left")
    found = joined.where("_place is not null").groupBy("_place").agg(
        F.sum("events").alias("events"), F.sum("anomalies").alias("anomalies"),
        (F.sum("_sum") / F.sum("_n")).alias("_avg"))
    report = found.select(
        "_place.station", "events", "anomalies",
        percent_rate(F.col("anomalies"), F.col("events")).alias("rate"),
        round_half_up(F.col("_avg"), 1).alias("avg_delay"), "_place.lat", "_place.lon",
    ).orderBy(F.desc("anomalies"), F.asc("station"))
    return report, joined.where("_place is null").select("station", "events")


def _json_row(report: DataFrame) -> Column:
    """A report row as a JSON object: nulls written out, also for numbers that aren't finite."""
    def value(name: str, kind: str) -> Column:
        column = F.col(name)
        if kind == "timestamp_ntz":
            return iso_text(column)
        return F.when(F.abs(column) < float("inf"), column) if kind == "double" else column
    return F.to_json(F.struct(*[value(n, k).alias(n) for n, k in report.dtypes]), {"ignoreNullFields": "false"})


def dashboard_reports(scored: DataFrame, coords: DataFrame) -> DataFrame:
    """All dashboard reports as (report, position, body), with each row's JSON text as the body.

    All of them read one DataFrame, whose files were listed once, so rows that
    are appended meanwhile are in none of them.
    """
    return report_rows({
        "hotspots": station_hotspots(scored, coords),
        "patterns": hourly_patterns(scored),
        "weather": weather_impact(scored),
        "events": event_day_impact(scored),
        "recent": recent_anomalies(scored),
        "stats": overall_stats(scored),
    })


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """Finished dashboard reports, by name, as (report, position, body)."""
    by_rate = F.desc("anomaly_pct")
    orders = {
        "hotspots": [F.desc("anomalies"), F.asc("station")],
        "patterns": [F.asc_nulls_last("hour")],
        "weather": [by_rate, F.asc("weather")],
        "events": [by_rate, F.asc("event")],
        "recent": [F.desc_nulls_first("ts"), F.desc("id")],
        "stats": [F.asc("total")],
    }
    rows = None
    for name, report in reports.items():  # reports are short: one row a station, hour or category
        part = report.select(F.lit(name).alias("report"),
                             F.row_number().over(Window.orderBy(*orders[name])).alias("position"),
                             _json_row(report).alias("body"))
        rows = part if rows is None else rows.union(part)
    return rows


def report_documents(rows: DataFrame) -> DataFrame:
    """One JSON array per dashboard report, from the rows of ``dashboard_reports``."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "body")))
    return rows.groupBy("report").agg(F.concat(
        F.lit("["), F.array_join(F.transform(ordered, lambda row: row["body"]), ","), F.lit("]")).alias("document"))
