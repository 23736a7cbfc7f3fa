"""The distributed rolling detector equals the sequential rule, however keys are split."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from delayscope.operators.rolling import DetectorSettings, RollingDetector, score_sequence
from delayscope.sources.messages import decode_messages, valid_events
from delayscope.sources.tables import read_table


def brute_force(pdf: pd.DataFrame, key="route", order="msg_id", value="delay_min", threshold=3.0):
    out = {}
    for _, g in pdf.drop_duplicates(order).sort_values(order).groupby(key, sort=False):
        for oid, (z, a) in zip(g[order], score_sequence(g[value].tolist(), threshold)):
            out[oid] = (z, a)
    return out


def check(rows: pd.DataFrame, expected: dict, order="msg_id"):
    assert len(rows) == len(expected)
    assert rows[order].is_unique
    for oid, z, a in zip(rows[order], rows["zscore"], rows["is_anomaly"]):
        ez, ea = expected[oid]
        assert a == ea
        assert z == pytest.approx(ez, rel=1e-12, abs=1e-12)


@pytest.fixture(scope="module")
def messages(spark, odd):
    raw = read_table(spark, odd, "delay_messages")
    return valid_events(raw), decode_messages(raw).toPandas()


def test_unsplit_matches_sequential(messages):
    events, decoded = messages
    rows = RollingDetector(events).rows().toPandas()
    check(rows, brute_force(decoded))


@pytest.mark.parametrize("chunk_rows,lead_rows", [(400, 100), (300, 5)])
def test_split_keys_match_sequential(messages, chunk_rows, lead_rows):
    # Tiny chunks split every busy route; a 5-row lead-in forces the repair rounds.
    events, decoded = messages
    det = RollingDetector(events, settings=DetectorSettings(chunk_rows=chunk_rows, lead_rows=lead_rows))
    check(det.rows().toPandas(), brute_force(decoded))
    assert det.chunks_split
    if lead_rows == 5:
        assert det.repair_rounds > 0
    whole = RollingDetector(events).final_state().toPandas().sort_values("route").reset_index(drop=True)
    split = det.final_state().toPandas().sort_values("route").reset_index(drop=True)
    pd.testing.assert_frame_equal(whole, split)


def test_keys_are_independent(messages):
    events, _ = messages
    full = RollingDetector(events).rows().where(F.col("route") != "Line A").toPandas()
    without = RollingDetector(events.where(F.col("route") != "Line A")).rows().toPandas()
    a = full.sort_values("msg_id").reset_index(drop=True)
    b = without.sort_values("msg_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_threshold_per_key_and_copies(spark):
    # Made-up rows: one key scored at two thresholds, each row landed twice.
    vals = [2.0, 4.0] * 15 + [6.2, 3.0, 6.2]
    rows = [(t, "r", i, v) for t in (2.5, 3.0) for i, v in enumerate(vals) for _ in range(2)]
    df = spark.createDataFrame(rows, "threshold double, route string, msg_id long, delay_min double")
    det = RollingDetector(df, keys=("threshold", "route"), threshold=F.col("threshold"),
                          settings=DetectorSettings(chunk_rows=40, lead_rows=10))
    got = det.rows().toPandas()
    for t in (2.5, 3.0):
        g = got[got.threshold == t].sort_values("msg_id")
        want = score_sequence(vals, threshold=t)
        assert list(g.is_anomaly) == [a for _, a in want]
        assert list(g.zscore) == pytest.approx([z for z, _ in want])


def test_quiet_period_leaves_empty_chunks(spark):
    # Made-up rows: a steady key spreads the arrival-order buckets; a bursty key
    # sends rows only at the start and at the end, so its middle chunks are empty.
    import random

    rng = random.Random(11)
    rows = []
    for i in range(6000):
        rows.append(("steady", i * 10, round(max(0.0, rng.gauss(3, 1.5)), 1)))
    for i in list(range(0, 400)) + list(range(5600, 6000)):
        x = rng.uniform(25, 60) if rng.random() < 0.03 else round(max(0.0, rng.gauss(5, 2)), 1)
        rows.append(("bursty", i * 10 + 5, x))
    df = spark.createDataFrame(rows, "route string, msg_id long, delay_min double")
    det = RollingDetector(df, settings=DetectorSettings(chunk_rows=200, lead_rows=40))
    got = det.rows().toPandas()
    assert det.chunks_split
    check(got, brute_force(pd.DataFrame(rows, columns=["route", "msg_id", "delay_min"])))


def test_lasting_shift_with_large_ids(spark):
    # Made-up rows: after a level shift no value is accepted any more, so every hand-off fails.
    # Ids this large have no exact double.
    first = 2 ** 55 + 1
    values = [2.0, 4.0] * 100 + [50.0, 52.0] * 1400
    rows = [("r", first + i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "route string, msg_id long, delay_min double")
    det = RollingDetector(df, settings=DetectorSettings(chunk_rows=100, lead_rows=25))
    got = det.rows().toPandas()
    check(got, brute_force(pd.DataFrame(rows, columns=["route", "msg_id", "delay_min"])))
    assert 2 <= det.repair_rounds <= 6  # about 30 chunks
