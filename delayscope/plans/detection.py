"""Detector runs and comparisons built on the rolling and per-batch detectors."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.context import is_rush_hour
from delayscope.functions.numeric import confusion_aggs, count_true, precision_recall
from delayscope.operators.batch_zscore import DEFAULT_BATCH_THRESHOLD, batch_scores, route_moments
from delayscope.operators.enrich import with_watch_flag
from delayscope.operators.ordering import runs_of
from delayscope.operators.rolling import DEFAULT_THRESHOLD, DetectorSettings, RollingDetector
from delayscope.plans.evaluation import quality_by
from delayscope.schemas import ROLLING_COLUMNS

SWEEP_THRESHOLDS = (2.0, 2.5, 3.0)


def rolling_scored(events: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Decoded events with the rolling ``zscore`` and ``is_anomaly``; copies dropped."""
    det = RollingDetector(events.select(*ROLLING_COLUMNS[:8]), threshold=threshold, settings=settings)
    return det.rows().select(*ROLLING_COLUMNS)


def threshold_sweep(events: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS,
                    settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Precision and recall of the rolling detector at each threshold.

    The threshold decides which values enter the baseline, so every
    threshold is its own scoring pass: rows are copied once per threshold
    and the detector runs keyed by (threshold, route), all passes at once.
    """
    slim = events.select("msg_id", "route", "delay_min", "injected")
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    copies = slim.withColumn("threshold", F.explode(arr))
    det = RollingDetector(copies, keys=("threshold", "route"), threshold=F.col("threshold"), settings=settings)
    # Every threshold has a row, also when no event was scored.
    none = events.sparkSession.range(1).select(F.explode(arr).alias("threshold"), *[
        F.lit(None).cast("boolean").alias(c) for c in ("is_anomaly", "injected")])
    scored = det.rows().select("threshold", "is_anomaly", "injected").unionByName(none)
    counts = scored.groupBy("threshold").agg(*confusion_aggs(F.col("is_anomaly"), F.col("injected")))
    return counts.select("threshold", "tp", "fp", "fn", *precision_recall()).orderBy("threshold")


def quality_by_route(scored: DataFrame) -> DataFrame:
    """Events, confusion counts, precision and recall per route."""
    return quality_by(scored, ["route"])


def detector_agreement(events: DataFrame, settings: DetectorSettings = DetectorSettings(),
                       batch_threshold: float = DEFAULT_BATCH_THRESHOLD) -> DataFrame:
    """Per route: events flagged by both detectors, by the rolling one only, by the batch one only.

    The per-batch verdict needs only each route's mean and deviation, so it
    is computed on the rolling output through a route-sized join instead of
    joining two event-sized results. The moments come from the decoded
    events, one row per message, not from the detector's output.
    """
    det = RollingDetector(events.select(*ROLLING_COLUMNS[:8]), settings=settings)
    rolling = det.rows().select(*ROLLING_COLUMNS)
    # The detector keeps its decoded input; the moments read that copy.
    moments = route_moments(det.events.dropDuplicates(["msg_id"]))
    both = batch_scores(rolling, moments, threshold=batch_threshold, zscore="_bz", flag="_batch")
    r, b = F.col("is_anomaly"), F.col("_batch")
    return both.groupBy("route").agg(
        F.count(F.lit(1)).alias("events"),
        count_true(r & b).alias("both"),
        count_true(r & ~b).alias("rolling_only"),
        count_true(~r & b).alias("batch_only"),
    )


def rolling_baseline_final(events: DataFrame, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Per route after all events: counts and the baseline's size, mean and deviation."""
    det = RollingDetector(events.select(*ROLLING_COLUMNS[:8]), settings=settings)
    return det.final_state().select(
        "route", "events", "anomalies", F.col("baseline_n").cast("int").alias("baseline_n"),
        "baseline_mean", "baseline_std",
    )


def anomaly_streaks(scored: DataFrame, bounds_from: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive anomalies per route in arrival order.

    One row per run: route, first and last message, their times, length and
    the largest score. A run of one is an isolated spike; longer runs look
    like incidents or a shifted level.
    """
    runs = runs_of(scored.select("msg_id", "route", "ts", "zscore", "is_anomaly"), "route", "msg_id",
                   "is_anomaly", bounds_from=bounds_from)
    first = F.min_by(F.struct("msg_id", "ts"), F.col("msg_id"))
    last = F.max_by(F.struct("msg_id", "ts"), F.col("msg_id"))
    agg = runs.groupBy("route", "_run").agg(
        first.alias("_f"), last.alias("_l"), F.count(F.lit(1)).alias("length"), F.max("zscore").alias("max_zscore"))
    return agg.select(
        "route", F.col("_f.msg_id").alias("start_msg_id"), F.col("_l.msg_id").alias("end_msg_id"),
        F.col("_f.ts").alias("start_ts"), F.col("_l.ts").alias("end_ts"), "length", "max_zscore",
    )


def context_rate_calibration(events: DataFrame, watch: DataFrame) -> DataFrame:
    """Observed planted-anomaly rate per (watch list, rush hour, weather, event day) cell."""
    cells = with_watch_flag(events, watch).select(
        "on_watch",
        F.coalesce(is_rush_hour(F.col("ts")), F.lit(False)).alias("rush"),
        "weather",
        F.col("event").isNotNull().alias("event_day"),
        "injected",
    )
    agg = cells.groupBy("on_watch", "rush", "weather", "event_day").agg(
        F.count(F.lit(1)).alias("events"), count_true(F.col("injected")).alias("injected")
    )
    return agg.withColumn("injected_rate", F.col("injected") / F.col("events"))


def delay_log_scores(log_events: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Rolling scores of imported delay-log events, file order standing for arrival."""
    det = RollingDetector(log_events.select("log_row", "route", "delay_min"), order="log_row",
                          threshold=threshold, settings=settings)
    return det.rows().select("log_row", "route", "zscore", "is_anomaly")

