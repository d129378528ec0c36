"""The exponentially weighted mean against its recurrence, step by step."""

import math
import random

import pytest

from panelspark.operators.features import ewm_frame


def recurrence(values, alpha):
    mean, weight, out = None, 0.0, []
    for x in values:
        weight *= 1 - alpha
        if x is not None:
            mean, weight = (x if mean is None else (weight * mean + alpha * x) / (weight + alpha)), 1.0
        out.append(mean)
    return out


def test_equals_recurrence_with_gaps(spark):
    rng = random.Random(3)
    series = {f"s{i}": [None if rng.random() < gaps else rng.gauss(0, 5) for _ in range(n)] for i, (n, gaps) in enumerate([(40, 0.3), (1, 0), (9, 1), (25, 0)])}
    rows = [(name, t, x) for name, values in series.items() for t, x in enumerate(values)]
    rng.shuffle(rows)
    got = ewm_frame(spark.createDataFrame(rows, "series string, ts_index int, x double"), ["x"], keys=["series"]).collect()
    assert len(got) == len(rows)
    want = {(name, t): m for name, values in series.items() for t, m in enumerate(recurrence(values, 2 / 6))}
    for r in got:
        m = want[r.series, r.ts_index]
        assert (r.x_ewm5 is None or math.isnan(r.x_ewm5)) if m is None else r.x_ewm5 == pytest.approx(m, rel=1e-12)
