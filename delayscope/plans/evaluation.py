"""Detection quality, latency and throughput of a scoring run.

Exact percentiles use distributed selection instead of one aggregate buffer
holding every distinct value: quantile sketches cut the values into pieces,
a count per piece finds the piece holding the wanted rank, and the search
narrows until few enough candidates remain to sort. Memory stays bounded
however large the table is; the answer is exact.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.numeric import confusion_aggs, count_true, precision_recall

# Candidates at or below this count are sorted directly to read off a rank.
SELECTION_CANDIDATES = 50_000
# Pieces each narrowing round cuts the remaining candidates into.
SELECTION_PIECES = 256
# Rank accuracy of the approximate percentiles: 1 / this of the row count.
APPROX_ACCURACY = 10_000


def detection_quality(scored: DataFrame, predicted: str = "is_anomaly", actual: str = "injected") -> DataFrame:
    """One row: tp, fp, fn, precision and recall of the verdicts against the label."""
    counts = scored.agg(*confusion_aggs(F.col(predicted), F.col(actual)))
    return counts.select("tp", "fp", "fn", *precision_recall())


def quality_by(scored: DataFrame, keys: Sequence[str], predicted: str = "is_anomaly",
               actual: str = "injected", with_events: bool = True) -> DataFrame:
    """Confusion counts, precision and recall per key."""
    extra = [F.count(F.lit(1)).alias("events")] if with_events else []
    counts = scored.groupBy(*keys).agg(*extra, *confusion_aggs(F.col(predicted), F.col(actual)))
    cols = list(keys) + (["events"] if with_events else [])
    return counts.select(*cols, "tp", "fp", "fn", *precision_recall())


def _pieces(cand: DataFrame) -> tuple[list[float], dict[int, int]]:
    """Cut candidates into about SELECTION_PIECES sketch-guided pieces; count each piece."""
    from pyspark.ml.feature import Bucketizer

    probs = [i / SELECTION_PIECES for i in range(1, SELECTION_PIECES)]
    edges = cand.approxQuantile("v", probs, 1.0 / (4 * SELECTION_PIECES))
    splits = sorted(set([-math.inf, math.inf] + [float(e) for e in edges]))
    pieces = Bucketizer(splits=splits, inputCol="v", outputCol="p").transform(cand)
    counts = {int(r["p"]): r["c"] for r in pieces.groupBy("p").agg(F.count(F.lit(1)).alias("c")).collect()}
    return splits, counts


def _within(values: DataFrame, lo: float, hi: float) -> DataFrame:
    if lo == -math.inf and hi == math.inf:
        return values
    return values.where((F.col("v") >= F.lit(lo)) & (F.col("v") < F.lit(hi)))


def _values_at_ranks(values: DataFrame, ranks: list[int]) -> dict[int, float]:
    """Values at 0-based ``ranks`` of the ascending non-null values ``v``.

    All ranks share each narrowing round while they fall in the same
    candidate range; a range small enough is sorted and read directly.
    """
    out: dict[int, float] = {}
    # Open searches: (lo, hi, values below lo, ranks looked for in [lo, hi)).
    open_ranges = [(-math.inf, math.inf, 0, sorted(set(ranks)))]
    while open_ranges:
        lo, hi, below, wanted = open_ranges.pop()
        cand = _within(values, lo, hi)
        stats = cand.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx")).first()
        if stats["mn"] == stats["mx"]:
            out.update({r: float(stats["mn"]) for r in wanted})
            continue
        if stats["n"] <= SELECTION_CANDIDATES:
            ordered = cand.orderBy("v")
            for r in wanted:
                out[r] = float(ordered.offset(r - below).limit(1).first()["v"])
            continue
        splits, counts = _pieces(cand)
        groups: dict[int, list[int]] = {}
        seen, piece_start = below, {}
        for p in range(len(splits) - 1):
            piece_start[p] = seen
            seen += counts.get(p, 0)
        for r in wanted:
            p = max(q for q in piece_start if piece_start[q] <= r and counts.get(q, 0) > 0)
            groups.setdefault(p, []).append(r)
        for p, rs in groups.items():
            new_lo, new_hi = max(lo, splits[p]), min(hi, splits[p + 1])
            if (new_lo, new_hi) == (lo, hi):
                # Every candidate fell in one piece: peel off the smallest value.
                smallest = float(stats["mn"])
                equal = cand.where(F.col("v") == F.lit(smallest)).count()
                out.update({r: smallest for r in rs if r < below + equal})
                rest = [r for r in rs if r >= below + equal]
                if rest:
                    open_ranges.append((math.nextafter(smallest, math.inf), hi, below + equal, rest))
            else:
                open_ranges.append((new_lo, new_hi, piece_start[p], rs))
    return out


def exact_percentiles(df: DataFrame, column: str, quantiles: Sequence[float]) -> list[float | None]:
    """Continuous percentiles with linear interpolation between nearest ranks."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        infinite = F.abs(F.col("v")) == F.lit(math.inf)
        row = values.agg(F.count(F.lit(1)).alias("n"), count_true(F.isnan("v")).alias("nan"),
                         count_true(infinite & (F.col("v") < 0)).alias("low"),
                         count_true(infinite & (F.col("v") > 0)).alias("high")).first()
        n = row["n"]
        if n == 0:
            return [None for _ in quantiles]
        positions = [q * (n - 1) for q in quantiles]
        ranks = [r for pos in positions for r in (math.floor(pos), math.ceil(pos))]
        # Infinite values and NaN (greatest of all, as Spark sorts it) take the outer ranks.
        low, high, nan = row["low"] or 0, n - (row["high"] or 0) - (row["nan"] or 0), n - (row["nan"] or 0)
        finite = values.where(~F.isnan("v") & ~infinite)
        at = {r: math.nan if r >= nan else math.inf if r >= high else -math.inf for r in ranks}
        inner = [r - low for r in ranks if low <= r < high]
        at |= {r + low: v for r, v in (_values_at_ranks(finite, inner) if inner else {}).items()}
        out = []
        for pos in positions:
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = at[lo], at[hi]
            out.append(a if lo == hi or a == b else a + (b - a) * (pos - lo))
        return out
    finally:
        values.unpersist()


def latency_percentiles(scored: DataFrame, column: str = "latency_ms") -> DataFrame:
    """Exact p50 and p95 of the latency, one row; nulls when there is no value."""
    p50, p95 = exact_percentiles(scored, column, [0.5, 0.95])
    spark = scored.sparkSession
    return spark.range(1).select(F.lit(p50).cast("double").alias("p50"), F.lit(p95).cast("double").alias("p95"))


def latency_percentiles_approx(scored: DataFrame, column: str = "latency_ms",
                               accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate p50 and p95 from a quantile sketch; each is an actual value."""
    p = F.percentile_approx(F.col(column), [0.5, 0.95], accuracy)
    return scored.agg(p.alias("_p")).select(F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def throughput(scored: DataFrame) -> DataFrame:
    """Events with both clocks, seconds from first publish to last scoring, and their rate."""
    both = scored.where(F.col("produced_at_ms").isNotNull() & F.col("scored_at_ms").isNotNull())
    agg = both.agg(
        F.count(F.lit(1)).alias("events"),
        ((F.max("scored_at_ms") - F.min("produced_at_ms")) / F.lit(1000.0)).alias("seconds"),
    )
    return agg.select(
        "events", "seconds",
        F.when(F.col("seconds") > 0, F.col("events") / F.col("seconds")).alias("events_per_sec"),
    )


def benchmark_summary(scored: DataFrame) -> DataFrame:
    """Volume, throughput, latency p50/p95 and detection quality in one row."""
    p50, p95 = exact_percentiles(scored, "latency_ms", [0.5, 0.95])
    both = F.col("produced_at_ms").isNotNull() & F.col("scored_at_ms").isNotNull()
    agg = scored.agg(
        F.count(F.lit(1)).alias("total"),
        count_true(both).alias("events"),
        F.max(F.when(both, F.col("scored_at_ms"))).alias("_last"),
        F.min(F.when(both, F.col("produced_at_ms"))).alias("_first"),
        *confusion_aggs(F.col("is_anomaly"), F.col("injected")),
    )
    seconds = (F.col("_last") - F.col("_first")) / F.lit(1000.0)
    return agg.select(
        "total", "events", seconds.alias("seconds"),
        F.when(seconds > 0, F.col("events") / seconds).alias("events_per_sec"),
        F.lit(p50).cast("double").alias("p50"), F.lit(p95).cast("double").alias("p95"),
        "tp", "fp", "fn", *precision_recall(),
    )
