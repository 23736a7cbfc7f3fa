"""Hand-derived cases of the rolling rule (single-machine kernel)."""

import math

import pytest

from delayscope.operators.rolling import RollingBaseline, score_sequence

# 30 values alternating 2 and 4: mean 3, population deviation 1.
B = [2.0, 4.0] * 15


def zs(values, **kw):
    return [z for z, _ in score_sequence(values, **kw)]


def flags(values, **kw):
    return [a for _, a in score_sequence(values, **kw)]


def test_warm_up_scores_zero():
    out = score_sequence(B[:29] + [60.0])
    assert all(z == 0.0 and not a for z, a in out)


def test_threshold_is_strict():
    z, a = score_sequence(B + [6.0])[-1]
    assert z == pytest.approx(3.0) and not a


def test_just_over_threshold():
    z, a = score_sequence(B + [6.5])[-1]
    assert z == pytest.approx(3.5) and a


def test_anomalies_stay_out_of_baseline():
    tail = score_sequence(B + [45.0, 45.0, 3.0])[-3:]
    assert [round(z, 6) for z, _ in tail] == [42.0, 42.0, 0.0]
    assert [a for _, a in tail] == [True, True, False]


def test_low_values_never_flagged():
    z, a = score_sequence(B + [-7.0])[-1]
    assert z == pytest.approx(-10.0) and not a


def test_constant_baseline_then_spike():
    tail = score_sequence([3.0] * 30 + [60.0, 60.0])[-2:]
    assert tail[0] == (0.0, False)
    assert tail[1][0] == pytest.approx(math.sqrt(30)) and tail[1][1]


def test_level_shift_flagged_forever():
    out = score_sequence(B + [10.0] * 100)[-100:]
    assert all(a for _, a in out)
    assert all(z == pytest.approx(7.0) for z, _ in out)


def test_eviction_with_small_window():
    got = zs([2, 4, 2, 4, 4, 4, 4, 50], window=4, minimum=2)
    want = [0, 0, -1, math.sqrt(2), 1, 1 / math.sqrt(3), 1 / math.sqrt(3), 0]
    assert got[:7] == pytest.approx(want[:7])
    assert not any(flags([2, 4, 2, 4, 4, 4, 4, 50], window=4, minimum=2)[:7])


def test_near_constant_variance_counts_as_zero():
    # 0.1 is not exact in binary; an exact variance of a constant baseline is 0.
    assert zs([0.1] * 40 + [0.1])[-1] == 0.0


def test_sums_depend_only_on_window_contents():
    a = RollingBaseline(window=5, minimum=1, values=[1.1, 2.2, 3.3, 4.4, 5.5])
    b = RollingBaseline(window=5, minimum=1, values=[9.9, 0.3, 1e-9, 1.1, 2.2, 3.3, 4.4, 5.5])
    assert a.same_as(b)
    assert a.zscore(7.7) == b.zscore(7.7)
    assert a.summary() == b.summary()


def test_restart_from_state_equals_uninterrupted():
    values = B + [45.0] + [3.0, 2.5, 3.5] * 20
    whole = score_sequence(values)
    first = RollingBaseline()
    head = [first.step(v, 3.0) for v in values[:31]]
    resumed = score_sequence(values[31:], start=list(first.values))
    assert head + resumed == whole


def test_invalid_settings_rejected():
    from delayscope.operators.rolling import DetectorSettings

    with pytest.raises(ValueError):
        DetectorSettings(window=10, minimum=20)
    with pytest.raises(ValueError):
        DetectorSettings(chunk_rows=10, lead_rows=5)
