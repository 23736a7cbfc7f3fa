"""Rolling z-score detector that keeps anomalies out of its own baseline.

For each key (a route, or a threshold and a route), events are taken in
arrival order. The baseline is the key's last ``window`` accepted values.
With fewer than ``minimum`` values the score is 0.0; otherwise it is
``(x - mean) / sd`` with the population deviation of the baseline, and 0.0
when the variance is at most 1e-12 of the mean square. An event is an
anomaly when its score is strictly above the threshold, and only
non-anomalies join the baseline. Each verdict therefore depends on all
earlier verdicts of the key: this is not a SQL window frame.

Exact arithmetic. Running sums are kept as exact integers (each double is a
multiple of a power of two), so the mean and variance are correctly rounded
functions of the values in the window alone, whatever the history of
additions and evictions. Two baselines holding the same values behave the
same from then on, which is what makes splitting a key safe.

Splitting hot keys. A key may hold a large share of all rows, and its scan is
sequential. Keys with more than ``chunk_rows`` rows are cut into contiguous
arrival-order chunks that run in parallel. Each chunk first replays a
lead-in, the tail of the previous chunk, from an empty baseline. The task of
the previous chunk checks the hand-off exactly: it replays the same tail from
empty alongside its real run and compares the two baselines at its end.
Where they differ, the chunks after it are scored again from the true end state,
and so on until every chunk has started from its true state. The answer is
exactly the sequential one; only the amount of parallel work depends on the
data.
"""

from __future__ import annotations

import math
from collections import deque
from dataclasses import dataclass
from typing import Iterator, Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.config import broadcast_if_small, shared_dir, ship_package

DEFAULT_WINDOW = 500
DEFAULT_MINIMUM = 30
DEFAULT_THRESHOLD = 3.0
# Rows of one key above which the key is split into parallel chunks.
DEFAULT_CHUNK_ROWS = 2_000_000
# Rows of the previous chunk replayed to warm up a chunk's baseline.
DEFAULT_LEAD_ROWS = 5_000
# Most global arrival-order buckets used to cut keys into chunks. A split
# key keeps at least MIN_BUCKETS_PER_CHUNK buckets per chunk, so a lead-in
# (a whole number of buckets) stays a small share of a chunk.
MAX_BUCKETS = 65536
MIN_BUCKETS_PER_CHUNK = 8
# Variance at or below this share of the mean square counts as zero.
FLAT_VARIANCE = 10**12


class RollingBaseline:
    """The last ``window`` accepted values of one key, with exact sums."""

    __slots__ = ("window", "minimum", "values", "scale", "s", "q")

    def __init__(self, window: int = DEFAULT_WINDOW, minimum: int = DEFAULT_MINIMUM,
                 values: Sequence[float] = ()):
        self.window = window
        self.minimum = minimum
        self.values: deque[float] = deque()
        self.scale = 0  # sums are integers in units of 2**-scale
        self.s = 0
        self.q = 0
        for v in values:
            self._add(float(v))

    def _fixed(self, x: float) -> int:
        num, den = x.as_integer_ratio()
        k = den.bit_length() - 1
        if k > self.scale:
            shift = k - self.scale
            self.s <<= shift
            self.q <<= 2 * shift
            self.scale = k
        return num << (self.scale - k)

    def _add(self, x: float) -> None:
        v = self._fixed(x)
        self.values.append(x)
        self.s += v
        self.q += v * v
        if len(self.values) > self.window:
            old = self._fixed(self.values.popleft())
            self.s -= old
            self.q -= old * old

    def zscore(self, x: float) -> float:
        n = len(self.values)
        if n < self.minimum or n == 0:
            return 0.0
        s, q = self.s, self.q
        spread = n * q - s * s  # n^2 * variance, exact
        if spread <= 0 or spread * FLAT_VARIANCE <= n * q:
            return 0.0
        unit = 1 << self.scale
        mean = s / (n * unit)
        sd = math.sqrt(spread / (n * n * unit * unit))
        if sd == 0.0:
            return 0.0  # a positive variance too small for a double: no score
        return (x - mean) / sd

    def step(self, x: float, threshold: float) -> tuple[float, bool]:
        """Score ``x``, then let it join the baseline unless it is an anomaly."""
        z = self.zscore(x)
        anomaly = z > threshold
        if not anomaly:
            self._add(x)
        return z, anomaly

    def same_as(self, other: "RollingBaseline") -> bool:
        return len(self.values) == len(other.values) and self.values == other.values

    def summary(self) -> tuple[int, float | None, float | None]:
        """Size, mean and population deviation of the held values."""
        n = len(self.values)
        if n == 0:
            return 0, None, None
        unit = 1 << self.scale
        spread = max(n * self.q - self.s * self.s, 0)
        return n, self.s / (n * unit), math.sqrt(spread / (n * n * unit * unit))


def score_sequence(values: Sequence[float], threshold: float = DEFAULT_THRESHOLD,
                   window: int = DEFAULT_WINDOW, minimum: int = DEFAULT_MINIMUM,
                   start: Sequence[float] = ()) -> list[tuple[float, bool]]:
    """Score one key's values in order; the single-machine form of the rule."""
    base = RollingBaseline(window, minimum, start)
    return [base.step(float(x), threshold) for x in values]


# Kinds of rows leaving the scoring tasks.
_ROW, _SUMMARY = 0, 1
# Kinds of rows entering them: a start state, a lead-in row, an own row.
_IN_STATE, _IN_LEAD, _IN_OWN = 0, 1, 2


@dataclass(frozen=True)
class DetectorSettings:
    window: int = DEFAULT_WINDOW
    minimum: int = DEFAULT_MINIMUM
    chunk_rows: int = DEFAULT_CHUNK_ROWS
    lead_rows: int = DEFAULT_LEAD_ROWS

    def __post_init__(self):
        if not 1 <= self.minimum <= self.window:
            raise ValueError("need 1 <= minimum <= window")
        if self.lead_rows < 1 or self.chunk_rows < 4 * self.lead_rows:
            raise ValueError("chunk_rows must be at least four lead-ins long")


def _summary_fields() -> list[T.StructField]:
    return [
        T.StructField("_kind", T.ByteType()),
        T.StructField("_handoff_ok", T.BooleanType()),
        T.StructField("_end_values", T.ArrayType(T.DoubleType())),
        T.StructField("_events", T.LongType()),
        T.StructField("_anomalies", T.LongType()),
        T.StructField("_end_n", T.IntegerType()),
        T.StructField("_end_mean", T.DoubleType()),
        T.StructField("_end_std", T.DoubleType()),
    ]


def _make_kernel(key_cols: list[str], order: str, value: str, out_cols: list[str],
                 out_names: list[str], settings: DetectorSettings):
    """Build the per-partition scoring function for ``mapInPandas``.

    Input rows arrive sorted by (key, chunk, input kind, order). A group is
    one chunk of one key. The function streams through the rows, so memory
    stays bounded by a few baselines whatever the size of a group.
    """
    window, minimum = settings.window, settings.minimum

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = None
        main = fresh = None
        last_order = None
        events = anomalies = 0
        group_keys: dict = {}
        summaries: list[dict] = []

        def close_group():
            nonlocal group
            if group is None:
                return
            tail = fresh if fresh is not None else RollingBaseline(window, minimum)
            n, mean, std = main.summary()
            row = dict(group_keys)
            row.update(_kind=_SUMMARY, _handoff_ok=tail.same_as(main), _end_values=list(main.values),
                       _events=events, _anomalies=anomalies, _end_n=n, _end_mean=mean, _end_std=std)
            summaries.append(row)
            group = None

        for pdf in batches:
            if pdf.empty:
                continue
            keys = list(zip(*(pdf[c].tolist() for c in key_cols), pdf["_chunk"].tolist()))
            kinds = pdf["_in"].tolist()
            orders = pdf[order].tolist()
            xs = pdf[value].tolist()
            thresholds = pdf["_threshold"].tolist()
            feeds = pdf["_feeds"].tolist()
            starts = pdf["_start_values"].tolist() if "_start_values" in pdf else None
            keep = [False] * len(pdf)
            zs = [0.0] * len(pdf)
            flags = [False] * len(pdf)
            for i, k in enumerate(keys):
                if k != group:
                    close_group()
                    group = k
                    group_keys = {c: v for c, v in zip(key_cols + ["_chunk"], k)}
                    main = RollingBaseline(window, minimum)
                    fresh = None
                    last_order = None
                    events = anomalies = 0
                kind = kinds[i]
                if kind == _IN_STATE:
                    main = RollingBaseline(window, minimum, () if starts[i] is None else starts[i])
                    continue
                if orders[i] == last_order:
                    continue  # a landed copy of the row just scored
                last_order = orders[i]
                x, t = float(xs[i]), float(thresholds[i])
                if kind == _IN_LEAD:
                    main.step(x, t)
                    continue
                if feeds[i] and fresh is None:
                    fresh = RollingBaseline(window, minimum)
                z, a = main.step(x, t)
                if fresh is not None:
                    fresh.step(x, t)
                keep[i] = True
                zs[i] = z
                flags[i] = a
                events += 1
                anomalies += a
            out = pdf.loc[keep, out_cols + ["_chunk"]].copy()
            out["zscore"] = [z for z, k in zip(zs, keep) if k]
            out["is_anomaly"] = [a for a, k in zip(flags, keep) if k]
            out["_kind"] = _ROW
            yield _with_columns(out, out_names)
        close_group()
        if summaries:
            yield _with_columns(pd.DataFrame(summaries), out_names)

    return kernel


def _with_columns(pdf: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    """``pdf`` with exactly ``names`` as columns; missing ones are all null."""
    for name in names:
        if name not in pdf.columns:
            pdf[name] = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
    return pdf[names]


class RollingDetector:
    """Runs the rolling rule over a DataFrame of events, splitting hot keys.

    ``rows()`` gives one row per distinct (key, order) input row with
    ``zscore`` and ``is_anomaly``; ``final_state()`` gives each key's
    baseline after its last event.
    """

    def __init__(self, events: DataFrame, *, keys: Sequence[str] = ("route",), order: str = "msg_id",
                 value: str = "delay_min", threshold: float | Column = DEFAULT_THRESHOLD,
                 settings: DetectorSettings = DetectorSettings()):
        if isinstance(threshold, (int, float)) and threshold < 0:
            raise ValueError("threshold must be >= 0")
        self.keys = list(keys)
        self.order = order
        self.value = value
        self.settings = settings
        self.spark = events.sparkSession
        ship_package(self.spark)
        thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
        self.pass_cols = [c for c in events.columns]
        # The input is read for the per-key counts and again for scoring;
        # keeping it avoids decoding the messages twice.
        self.events = events.withColumn("_threshold", thr.cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
        self._rows: DataFrame | None = None
        self._summaries: DataFrame | None = None
        # How many chunks were split off and how many rounds rescored a chunk.
        self.chunks_split = False
        self.repair_rounds = 0

    # -- planning ---------------------------------------------------------
    def _out_schema(self) -> T.StructType:
        # Summary rows leave the event columns null, so every field is nullable.
        fields = [T.StructField(f.name, f.dataType, True) for f in self.events.schema.fields
                  if f.name in self.pass_cols]
        fields += [
            T.StructField("zscore", T.DoubleType()),
            T.StructField("is_anomaly", T.BooleanType()),
            T.StructField("_chunk", T.IntegerType()),
        ]
        names = {f.name for f in fields}
        fields += [f for f in _summary_fields() if f.name not in names]
        return T.StructType(fields)

    def _chunked_input(self) -> tuple[DataFrame, DataFrame | None]:
        """Label rows with their chunk and add lead-in copies where keys split.

        Returns the labelled rows and, when some key is split, a small table
        of each key's last chunk number.
        """
        s = self.settings
        counts = self.events.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("_n"))
        max_n = counts.agg(F.max("_n").alias("mx")).first()["mx"] or 0
        base = self.events.withColumns({"_chunk": F.lit(0), "_in": F.lit(_IN_OWN), "_feeds": F.lit(False)})
        if max_n <= s.chunk_rows:
            return base, None
        from pyspark.ml.feature import Bucketizer

        shared_dir(self.spark)  # split keys are checkpointed
        per_chunk = MIN_BUCKETS_PER_CHUNK
        buckets = int(min(MAX_BUCKETS, max(2 * per_chunk, per_chunk * math.ceil(max_n / s.chunk_rows))))
        probs = [i / buckets for i in range(1, buckets)]
        cuts = self.events.approxQuantile(self.order, probs, 1.0 / buckets)
        splits = [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]
        nb = len(splits) - 1
        # Per key: how many global buckets make one chunk, and how many
        # trailing buckets of a chunk feed the next chunk's lead-in.
        stride = F.greatest(F.lit(per_chunk), F.floor(F.lit(s.chunk_rows * nb) / F.col("_n"))).cast("int")
        lead = F.ceil(F.lit(s.lead_rows * nb) / F.col("_n")).cast("int")
        plan = counts.select(*self.keys, stride.alias("_stride"), lead.alias("_lead_b")).withColumn(
            "_lead_b", F.greatest(F.lit(1), F.least(F.col("_lead_b"), F.floor(F.col("_stride") / 4).cast("int")))
        ).withColumn("_last", F.floor(F.lit(nb - 1) / F.col("_stride")).cast("int"))
        plan = plan.checkpoint(eager=True)
        tagged = self.events.withColumn("_order_d", F.col(self.order).cast("double"))
        tagged = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_bucket_d").transform(tagged)
        tagged = tagged.join(broadcast_if_small(plan), self.keys, "inner")
        bucket = F.col("_bucket_d").cast("int")
        chunk = F.floor(bucket / F.col("_stride")).cast("int")
        feeds = (F.pmod(bucket, F.col("_stride")) >= F.col("_stride") - F.col("_lead_b")) & (chunk < F.col("_last"))
        tagged = tagged.withColumns({"_chunk": chunk, "_feeds": feeds})
        copies = F.explode(F.when(F.col("_feeds"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
        tagged = tagged.withColumn("_copy", copies).select(
            *self.events.columns,
            (F.col("_chunk") + F.col("_copy")).cast("int").alias("_chunk"),
            F.when(F.col("_copy") == 1, F.lit(_IN_LEAD)).otherwise(F.lit(_IN_OWN)).alias("_in"),
            (F.col("_feeds") & (F.col("_copy") == 0)).alias("_feeds"),
        )
        return tagged, plan.select(*self.keys, "_last")

    def _score(self, prepared: DataFrame) -> DataFrame:
        schema = self._out_schema()
        kernel = _make_kernel(self.keys, self.order, self.value, self.pass_cols, schema.names, self.settings)
        ordered = prepared.repartition(*[F.col(k) for k in self.keys], F.col("_chunk")).sortWithinPartitions(
            *self.keys, "_chunk", "_in", self.order
        )
        return ordered.mapInPandas(kernel, schema)

    # -- execution ----------------------------------------------------------
    def _run(self) -> None:
        if self._rows is not None:
            return
        prepared, last = self._chunked_input()
        scored = self._score(prepared)
        if last is None:
            self._rows = scored.where(F.col("_kind") == _ROW)
            self._summaries = scored.where(F.col("_kind") == _SUMMARY)
            return
        self.chunks_split = True
        # Scored rows feed both the hand-off check and the result: keep them.
        scored = scored.checkpoint(eager=True)
        rows = scored.where(F.col("_kind") == _ROW)
        summ = (self._summary_table(scored).join(broadcast_if_small(last), self.keys, "inner")
                .withColumn("_start_fixed", F.lit(False)))
        self._rows, self._summaries = self._repair(prepared, rows, summ.checkpoint(eager=True), last)

    def _summary_table(self, scored: DataFrame) -> DataFrame:
        return scored.where(F.col("_kind") == _SUMMARY).select(
            *self.keys, "_chunk", "_handoff_ok", "_end_values", "_events", "_anomalies",
            "_end_n", "_end_mean", "_end_std",
        )

    def _frontier(self, summ: DataFrame) -> DataFrame:
        """Per key, the first chunk whose start state is not known to be right.

        A chunk started right when it is the key's first chunk with rows, or
        when it was rescored from its predecessor's end, or when its
        predecessor is the chunk just before it and that predecessor's
        hand-off check passed. A key may have no rows in some chunks (a quiet
        period); the predecessor is then the last chunk that has rows, and
        the chunk after the gap warmed up on nothing, so it is rescored.
        """
        w = Window.partitionBy(*self.keys).orderBy("_chunk")
        linked = summ.select(
            *self.keys, "_chunk", "_start_fixed",
            F.lag("_chunk").over(w).alias("_prev"),
            F.lag("_handoff_ok").over(w).alias("_prev_ok"),
            F.lag("_end_values").over(w).alias("_prev_end"),
        )
        suspect = linked.where(
            ~F.col("_start_fixed") & F.col("_prev").isNotNull()
            & ((F.col("_prev") != F.col("_chunk") - 1) | ~F.col("_prev_ok"))
        )
        first = suspect.groupBy(*self.keys).agg(F.min("_chunk").alias("_chunk"))
        return first.join(suspect.select(*self.keys, "_chunk", "_prev_end"), self.keys + ["_chunk"], "inner")

    def _repair(self, prepared: DataFrame, rows: DataFrame, summ: DataFrame,
                last: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rescore chunks whose start state may be wrong, first ones first.

        Each round takes, per key, the first chunk whose start is not known
        to be right; every chunk before it is exact, so it is scored again
        from its predecessor's end state. The same task goes on through the
        chunks after it: one in the first round, two in the second, then four,
        and so on. A key whose level shifted for good, where every hand-off
        fails, thus needs rounds with the logarithm of its chunks only.
        """
        while True:
            frontier = self._frontier(summ).checkpoint(eager=True)
            if frontier.isEmpty():
                return rows, summ
            through = F.col("_chunk") + F.lit(2 ** self.repair_rounds - 1)
            self.repair_rounds += 1
            starts = frontier.select(*self.keys, through.cast("int").alias("_chunk"),
                                     F.col("_prev_end").alias("_start_values"))
            targets = broadcast_if_small(frontier.select(
                *[F.col(k).alias(f"_to_{k}") for k in self.keys],
                F.col("_chunk").alias("_from"), through.cast("int").alias("_through")))

            def hit(df: DataFrame):
                same = F.lit(True)
                for k in self.keys:
                    same = same & (df[k] == F.col(f"_to_{k}"))
                return same & df["_chunk"].between(F.col("_from"), F.col("_through"))

            # Chunks that are scored together carry the last one's number, and only that one feeds the next.
            own = prepared.where(F.col("_in") != _IN_LEAD)
            own = own.join(targets, hit(own), "inner").select(
                *self.events.columns, F.col("_through").alias("_chunk"), "_in",
                (F.col("_feeds") & (F.col("_chunk") == F.col("_through"))).alias("_feeds"),
                F.lit(None).cast(T.ArrayType(T.DoubleType())).alias("_start_values"))
            state_rows = starts.select(
                *[F.col(c) if c in self.keys else self._blank(c) for c in self.pass_cols],
                F.lit(0.0).alias("_threshold"), "_chunk", F.lit(_IN_STATE).alias("_in"),
                F.lit(False).alias("_feeds"), "_start_values",
            )
            rescored = self._score(own.unionByName(state_rows)).checkpoint(eager=True)
            new_summ = (self._summary_table(rescored).join(broadcast_if_small(last), self.keys, "inner")
                        .withColumn("_start_fixed", F.lit(True)))
            summ = summ.join(targets, hit(summ), "left_anti").unionByName(new_summ).checkpoint(eager=True)
            rows = rows.join(targets, hit(rows), "left_anti").unionByName(rescored.where(F.col("_kind") == _ROW))

    def _blank(self, name: str) -> Column:
        """What a start-state row holds in an event column.

        Zero in whole-number columns: beside a null, pandas would turn a
        batch's numbers into doubles, and large ids would lose their last digits.
        """
        kind = self.events.schema[name].dataType
        return F.lit(0 if isinstance(kind, T.IntegralType) else None).cast(kind).alias(name)

    def release(self) -> None:
        """Drop the kept copy of the input once the results have been used."""
        self.events.unpersist()

    def rows(self) -> DataFrame:
        self._run()
        return self._rows.select(*self.pass_cols, "zscore", "is_anomaly")

    def final_state(self) -> DataFrame:
        """Per key: events, anomalies and the baseline left after the last event."""
        self._run()
        s = self._summaries
        totals = s.groupBy(*self.keys).agg(
            F.sum("_events").cast("bigint").alias("events"),
            F.sum("_anomalies").cast("bigint").alias("anomalies"),
            F.max_by(F.struct("_end_n", "_end_mean", "_end_std"), F.col("_chunk")).alias("_last_state"),
        )
        return totals.select(
            *self.keys, "events", "anomalies",
            F.col("_last_state._end_n").alias("baseline_n"),
            F.col("_last_state._end_mean").alias("baseline_mean"),
            F.col("_last_state._end_std").alias("baseline_std"),
        )


def rolling_zscore(events: DataFrame, *, keys: Sequence[str] = ("route",), order: str = "msg_id",
                   value: str = "delay_min", threshold: float | Column = DEFAULT_THRESHOLD,
                   settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Score events by the rolling rule; one row per distinct (key, order)."""
    return RollingDetector(events, keys=keys, order=order, value=value, threshold=threshold,
                           settings=settings).rows()
