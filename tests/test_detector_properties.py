"""Properties of the rolling rule: exact statistics, and no dependence on batch cuts."""

import math
from collections import deque
from fractions import Fraction

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from delayscope.operators.rolling import RollingDetector, score_sequence


def from_scratch(values, threshold, window, minimum):
    """The rule with every statistic recomputed exactly from the held values."""
    held, out = deque(), []
    for x in values:
        n = len(held)
        z = 0.0
        if n >= minimum:
            s = sum(Fraction(v) for v in held)
            q = sum(Fraction(v) ** 2 for v in held)
            spread = n * q - s * s
            sd = math.sqrt(float(spread / (n * n))) if spread > 0 else 0.0
            if spread * 10**12 > n * q and sd > 0:
                z = (x - float(s / n)) / sd
        flagged = z > threshold
        if not flagged:
            held.append(x)
            if len(held) > window:
                held.popleft()
        out.append((z, flagged))
    return out


values = st.lists(
    st.one_of(st.floats(0, 60, allow_nan=False).map(lambda v: round(v, 1)),
              st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
    max_size=120,
)


@settings(max_examples=150, deadline=None)
@given(values, st.sampled_from([0.0, 1.0, 2.5, 3.0]), st.integers(1, 12), st.integers(1, 12))
def test_exact_sums_match_recomputation(xs, threshold, window, minimum):
    minimum = min(minimum, window)
    assert score_sequence(xs, threshold, window, minimum) == from_scratch(xs, threshold, window, minimum)


def test_arrow_batch_boundaries_do_not_matter(spark, small):
    from delayscope.sources.messages import decode_messages, valid_events
    from delayscope.sources.tables import read_table

    raw = read_table(spark, small, "delay_messages")
    want = RollingDetector(valid_events(raw)).rows().toPandas().sort_values("msg_id").reset_index(drop=True)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = RollingDetector(valid_events(raw)).rows().toPandas().sort_values("msg_id").reset_index(drop=True)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    pd.testing.assert_frame_equal(got, want)
    assert len(got) == decode_messages(raw).count()
