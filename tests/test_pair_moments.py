"""Moments of feature and target pairs, merged over Arrow batches."""

import numpy as np
import pytest

from panelspark.operators.correlation import pair_moments
from panelspark.plans.dependence import information_coefficients


@pytest.fixture
def small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    yield
    spark.conf.set(key, old)


def test_moments_match_two_passes_over_all_rows(spark, small_batches):
    rng = np.random.default_rng(5)
    x, y, w = 1e6 + rng.normal(size=90), rng.normal(size=90), 10.0 ** rng.integers(-6, 9, 90)
    rows = [(i % 2, float(y[i]), None if i % 11 == 0 else float(w[i]), None if i % 9 == 0 else float(x[i])) for i in range(90)]
    df = spark.createDataFrame(rows, "horizon int, y_target double, weight double, x double")
    got = {r.horizon: r for r in pair_moments(df, ["horizon"], ["x"], "y_target", "weight").collect()}
    for h in (0, 1):
        pairs = [r for r in rows if r[0] == h and r[3] is not None]
        for kept, n, names in ((pairs, "n", ("xx", "yy", "xy")), ([r for r in pairs if r[2] is not None], "wn", ("w_xx", "w_yy", "w_xy"))):
            yy, ww, xx = (np.array([r[i] if r[i] is not None else np.nan for r in kept]) for i in (1, 2, 3))
            ww = np.ones(len(kept)) if n == "n" else ww
            dx, dy = xx - np.average(xx, weights=ww), yy - np.average(yy, weights=ww)
            assert got[h][n] == len(kept)
            assert [got[h][c] for c in names] == pytest.approx([ww @ dx**2, ww @ dy**2, ww @ (dx * dy)], rel=1e-6)


def test_coefficients_make_no_row_for_every_value(spark):
    rows = [(1, float(i), 1.0, float(i * i), float(-i)) for i in range(20)]
    df = spark.createDataFrame(rows, "horizon int, y_target double, weight double, a double, b double")
    out = information_coefficients(df, ["a", "b"])
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r.feature: round(r.ic, 6) for r in out.collect()}["b"] == -1.0
