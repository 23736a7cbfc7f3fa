"""Runnable jobs: each reads the named tables of a folder and returns its result.

Every job takes ``(spark, folder)`` where ``folder`` holds the Parquet
tables (``delay_messages``, ``scored_events``, ``delay_log_rows``,
``weather_archive``, ``calendar_days``, ``station_coords``,
``watch_stations``, ``route_stops``). Jobs that store a table write it to a
new folder under the session's shared folder (``spark.checkpoint.dir``) and
return what they wrote.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.config import shared_dir, spread, work_dir
from delayscope.operators import batch_zscore as bz
from delayscope.operators.enrich import context_risk, with_calendar, with_watch_flag, with_weather
from delayscope.operators.membership import off_route_events
from delayscope.operators.ordering import late_arrivals as late_arrival_rows
from delayscope.operators.rolling import RollingDetector
from delayscope.plans import detection, evaluation, reports
from delayscope.plans.coverage import DEFAULT_TIME_ZONE, weather_gaps
from delayscope.plans.delay_files import score_delay_files
from delayscope.plans.scored_table import rebuild_scored_table, repair_context
from delayscope.schemas import SCORED_EVENTS
from delayscope.sources import calendar as cal
from delayscope.sources import delay_log as dlog
from delayscope.sources import messages as msg
from delayscope.sources import weather as wx
from delayscope.sources.committed_table import CommittedTable
from delayscope.sources.tables import read_replaced, read_scored, read_table, replace_table, write_table


# -- shared inputs -------------------------------------------------------------

def _raw(spark, folder):
    return spread(read_table(spark, folder, "delay_messages"))


def _decoded(spark, folder):
    return msg.decode_messages(_raw(spark, folder))


def _lookup(spark, folder):
    return wx.weather_lookup(read_table(spark, folder, "weather_archive"))


def _calendar(spark, folder):
    return cal.calendar_lookup(_calendar_days(spark, folder))


def _calendar_days(spark, folder):
    """The stored calendar; one that was never written has no days."""
    try:
        return read_table(spark, folder, "calendar_days")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "day_key string, event_name string")


def _log_rows(spark, folder):
    return read_table(spark, folder, "delay_log_rows")


# -- messages ----------------------------------------------------------------------

def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages as typed events, one row per message id; invalid ones go to a rejects table."""
    write_table(msg.quarantine_messages(_raw(spark, folder)), f"{work_dir(spark, 'message_decode')}/rejects")
    return _decoded(spark, folder)


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid messages with their first broken rule, written to a rejects table."""
    rejects = msg.quarantine_messages(_raw(spark, folder))
    return write_table(rejects, work_dir(spark, "message_quarantine"))


def message_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The raw message table with landing replays removed, written as a new table."""
    return write_table(msg.dedupe_messages(_raw(spark, folder)), work_dir(spark, "message_dedupe"))


def event_json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events re-encoded as JSON messages keyed by route, written to a folder."""
    encoded = msg.encode_events(_decoded(spark, folder))
    return write_table(encoded, work_dir(spark, "event_json_encode"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Events that arrived after a later-timed event of their route."""
    raw = _raw(spark, folder)
    return late_arrival_rows(msg.valid_events(raw), bounds_from=raw.select("msg_id"))


def route_membership_check(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages whose station is not a stop of their route."""
    events = _decoded(spark, folder).select("msg_id", "route", "station")
    return off_route_events(events, read_table(spark, folder, "route_stops"))


# -- enrichment ----------------------------------------------------------------------

def enrich_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather category of each valid message's local hour, 'unknown' when missing."""
    events = _decoded(spark, folder).select("msg_id", "ts")
    return with_weather(events, _lookup(spark, folder), key_out="hour_key").select(
        "msg_id", "hour_key", "weather_lookup")


def enrich_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar event name of each valid message's date, null on regular days."""
    events = _decoded(spark, folder).select("msg_id", "ts")
    return with_calendar(events, _calendar(spark, folder)).select("msg_id", "event_lookup")


def watch_list_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message with whether its station is on the watch list."""
    events = _decoded(spark, folder).select("msg_id", "station")
    return with_watch_flag(events, read_table(spark, folder, "watch_stations")).select(
        "msg_id", "station", "on_watch")


def context_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Expected anomaly rate of each valid message from its context."""
    events = _decoded(spark, folder).select("msg_id", "ts", "station")
    scored = context_risk(events, _lookup(spark, folder), _calendar(spark, folder),
                          read_table(spark, folder, "watch_stations"))
    return scored.select("msg_id", "on_watch", "rush", "weather_lookup", "event_lookup", "risk")


def context_rate_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Observed planted-anomaly rate per context cell."""
    return detection.context_rate_calibration(_decoded(spark, folder), read_table(spark, folder, "watch_stations"))


def weather_coverage(spark: SparkSession, folder: str, time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Hours of the message span that the weather lookup lacks, with their message counts."""
    return weather_gaps(_decoded(spark, folder), _lookup(spark, folder), time_zone)


# -- weather and calendar lookups --------------------------------------------------------

def weather_archive_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per returned hour entry of the weather archive."""
    return wx.flatten_archive(read_table(spark, folder, "weather_archive"))


def stored_weather(spark: SparkSession) -> str:
    """Where the stored weather lookup is; ``read_replaced`` reads it."""
    return f"{shared_dir(spark)}/tables/weather_lookup"


def weather_lookup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the hour-to-weather lookup and replace the stored one."""
    return replace_table(_lookup(spark, folder), stored_weather(spark))


def calendar_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Date-to-name calendar lookup; rejected keys are written aside."""
    days = _calendar_days(spark, folder)
    base = work_dir(spark, "calendar_lookup_load")
    write_table(cal.calendar_rejects(days), f"{base}/rejects")
    return cal.calendar_lookup(days)


# -- delay log ------------------------------------------------------------------------------

def delay_log_import(spark: SparkSession, folder: str) -> DataFrame:
    """Delay-log rows turned into events; unreadable rows go to a rejects table with the reason."""
    write_table(dlog.delay_log_rejects(_log_rows(spark, folder)), f"{work_dir(spark, 'delay_log_import')}/rejects")
    return dlog.import_delay_log(_log_rows(spark, folder))


def delay_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Delay-log rows the import skips, with the first reason."""
    return dlog.delay_log_rejects(_log_rows(spark, folder))


def delay_log_first_n(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    """The first ``n`` valid delay-log rows in file order."""
    return dlog.first_valid_rows(_log_rows(spark, folder), n)


def delay_log_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Valid delay-log rows published as JSON messages keyed by route to a folder."""
    rows = _log_rows(spark, folder)
    base = work_dir(spark, "delay_log_publish")
    write_table(dlog.delay_log_rejects(rows), f"{base}/rejects")
    messages = dlog.publish_messages(dlog.import_delay_log(rows))
    dlog.write_messages(messages, f"{base}/topic")
    return spark.read.schema("log_row bigint, msg_key string, msg_value string").json(f"{base}/topic")


def delay_log_score(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling scores of the delay-log events in file order."""
    return detection.delay_log_scores(dlog.import_delay_log(_log_rows(spark, folder)))


def delay_log_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Imported delay-log events with weather and calendar context filled in."""
    events = dlog.import_delay_log(_log_rows(spark, folder)).drop("weather", "event")
    e = with_weather(events, _lookup(spark, folder), out="weather")
    e = with_calendar(e, _calendar(spark, folder), out="event")
    return e.select("log_row", "ts", "route", "station", "delay_min", "weather", "event", "injected")


def delay_log_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily incidents, total delay minutes and delayed incidents per line."""
    events = dlog.import_delay_log(_log_rows(spark, folder))
    return events.groupBy("route", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("delay_min").alias("delay_total"),
        F.count(F.when(F.col("delay_min") > 0, F.lit(1))).alias("delayed"),
    )


def delay_log_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot report of the delay log, whose station spelling differs from the map's.

    Log stations that match none on the map are written aside.
    """
    events = dlog.import_delay_log(_log_rows(spark, folder)).select("log_row", "route", "station", "delay_min")
    scored = RollingDetector(events, order="log_row").rows()
    report, unmatched = reports.hotspots_by_plain_name(scored, _coords(spark, folder))
    write_table(unmatched, f"{work_dir(spark, 'delay_log_hotspots')}/unmatched_stations")
    return report


def delay_files_score(spark: SparkSession, folder: str) -> DataFrame:
    """Delay-log files imported, enriched from the JSON lookups beside them, scored and stored."""
    return score_delay_files(read_table(spark, folder, "source_files"), work_dir(spark, "delay_files_score"))


# -- detectors ----------------------------------------------------------------------------

def rolling_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid message scored against its route's rolling normal."""
    return detection.rolling_scored(msg.valid_events(_raw(spark, folder)))


def batch_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid message scored against its route's mean and deviation in one batch."""
    events = _decoded(spark, folder).drop("produced_at_ms")
    return bz.batch_zscore(events).select(
        "msg_id", "ts", "route", "station", "delay_min", "weather", "event", "injected", "zscore", "is_anomaly")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the rolling detector at thresholds 2.0, 2.5 and 3.0."""
    return detection.threshold_sweep(msg.valid_events(_raw(spark, folder)))


def detection_quality_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per-route precision and recall of the rolling detector."""
    return detection.quality_by_route(rolling_zscore(spark, folder))


def detector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Route-by-route agreement of the rolling and per-batch detectors."""
    return detection.detector_agreement(msg.valid_events(_raw(spark, folder)))


def rolling_baseline_final(spark: SparkSession, folder: str) -> DataFrame:
    """Per-route detector state after all messages."""
    return detection.rolling_baseline_final(msg.valid_events(_raw(spark, folder)))


# -- reports over the scored table ----------------------------------------------------------------

def _coords(spark, folder):
    return read_table(spark, folder, "station_coords")


def hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Station hotspot report with coordinates."""
    return reports.station_hotspots(read_scored(spark, folder), _coords(spark, folder))


def hotspot_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Marker radius and hue of each hotspot."""
    return reports.hotspot_severity(hotspots(spark, folder))


def top_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stations with the most anomalies among those on the map."""
    return reports.top_stations(hotspots(spark, folder))


def route_station_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspots per (route, station) pair, with whether the pair is in the network table."""
    return reports.route_station_hotspots(read_scored(spark, folder), read_table(spark, folder, "route_stops"))


def anomaly_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive rolling-detector anomalies per route."""
    raw = _raw(spark, folder)
    scored = detection.rolling_scored(msg.valid_events(raw))
    return detection.anomaly_streaks(scored, bounds_from=raw.select("msg_id"))


def unmapped_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations without coordinates, with their traffic."""
    return reports.unmapped_stations(read_scored(spark, folder), _coords(spark, folder))


def hourly_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies and mean delay per hour of day."""
    return reports.hourly_patterns(read_scored(spark, folder))


def weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly rate per weather category."""
    return reports.weather_impact(read_scored(spark, folder))


def event_day_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly rate per calendar event name."""
    return reports.event_day_impact(read_scored(spark, folder))


def overall_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total events, anomalies and mean latency."""
    return reports.overall_stats(read_scored(spark, folder))


def recent_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 latest anomalies."""
    return reports.recent_anomalies(read_scored(spark, folder))


def hourly_weather_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly rate per hour of day and weather category."""
    return reports.hourly_weather_matrix(read_scored(spark, folder))


def watch_list_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly rate at watch-list stations against the others."""
    return reports.watch_list_impact(read_scored(spark, folder), read_table(spark, folder, "watch_stations"))


def rush_hour_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly rate and mean delay in rush hours against other hours."""
    return reports.rush_hour_impact(read_scored(spark, folder))


def route_daily_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Daily anomalies and mean delay per route."""
    return reports.route_daily_anomalies(read_scored(spark, folder))


def anomaly_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The anomalies-only slice of the scored table, written for alerting."""
    return write_table(reports.anomalies_only(read_scored(spark, folder)), work_dir(spark, "anomaly_extract"))


def scored_rows_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The scored table with replayed copies collapsed, written as a new table."""
    return write_table(reports.dedupe_scored_rows(read_scored(spark, folder)), work_dir(spark, "scored_rows_dedupe"))


def dashboard_reports_publish(spark: SparkSession, folder: str) -> DataFrame:
    """All dashboard reports from one state of the scored table, stored as JSON ready to serve."""
    out = work_dir(spark, "dashboard_reports_publish")
    rows = write_table(reports.dashboard_reports(read_scored(spark, folder), _coords(spark, folder)), f"{out}/rows")
    reports.report_documents(rows).write.partitionBy("report").text(f"{out}/documents")
    return rows


def dashboard_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """From raw messages through context, scoring and the stored table to all dashboard reports."""
    out = work_dir(spark, "dashboard_rebuild")
    write_table(msg.quarantine_messages(_raw(spark, folder)), f"{out}/rejects")
    table = CommittedTable(spark, f"{shared_dir(spark)}/tables/rebuilt_scored_events", SCORED_EVENTS)
    rebuild_scored_table(_raw(spark, folder), _lookup(spark, folder), _calendar(spark, folder), table)
    return write_table(reports.dashboard_reports(table.read(), _coords(spark, folder)), f"{out}/reports")


def scored_context_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored weather lookup, then correct the context of the stored events from it."""
    weather_lookup_refresh(spark, folder)
    fixed = repair_context(read_scored(spark, folder), read_replaced(spark, stored_weather(spark)),
                           _calendar(spark, folder))
    return write_table(fixed, f"{work_dir(spark, 'scored_context_repair')}/scored_events")


# -- evaluation ------------------------------------------------------------------------------------

def detection_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision and recall of the stored verdicts."""
    return evaluation.detection_quality(read_scored(spark, folder))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 95th percentile of the scoring latency."""
    return evaluation.latency_percentiles(read_scored(spark, folder))


def latency_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of the scoring latency."""
    return evaluation.latency_percentiles_approx(read_scored(spark, folder))


def throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Events and events per second from first publish to last scoring."""
    return evaluation.throughput(read_scored(spark, folder))
