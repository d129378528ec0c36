"""Shape statistics against NumPy."""

import math

import numpy as np
import pytest

from panelspark import spec
from panelspark.plans.shapes import series_shape_extraction, shape_statistics
from panelspark.sources.panel import current_train


def longest(flags):
    best = run = 0
    for hit in flags:
        run = run + 1 if hit else 0
        best = max(best, run)
    return best


def measured(x):
    n, none = len(x), None
    if not n:
        zero = ["abs_energy", "count_above_mean", "count_below_mean", "longest_run_above_mean", "longest_run_below_mean", "mean_crossings", "peaks"]
        return dict.fromkeys(zero, 0.0) | dict.fromkeys(["mean_abs_change", "quantile_10", "quantile_90", "first_max", "first_min", "autocorrelation_1", "trend_slope"])
    x = np.array(x)
    c = x - (x[0] + (x - x[0]).mean())
    up, down, flat = c > 1e-9, c < -1e-9, c.std() < 1e-6
    return {
        "abs_energy": (x**2).sum(),
        "mean_abs_change": np.abs(np.diff(x)).mean() if n > 1 else none,
        "quantile_10": np.quantile(x, 0.1),
        "quantile_90": np.quantile(x, 0.9),
        "count_above_mean": up.sum(),
        "count_below_mean": down.sum(),
        "longest_run_above_mean": longest(up),
        "longest_run_below_mean": longest(down),
        "mean_crossings": (up[1:] != up[:-1]).sum(),
        "peaks": sum(x[i] > x[i - 1] and x[i] > x[i + 1] for i in range(1, n - 1)),
        "first_max": x.argmax() / n,
        "first_min": x.argmin() / n,
        "autocorrelation_1": none if flat or n < 2 else (c[1:] * c[:-1]).sum() / ((n - 1) * c.var()),
        "trend_slope": 0.0 if flat else np.polyfit(np.arange(n), x, 1)[0],
    }


SERIES = [[], [3.0], [2.0, 2.0], [1.0, 3.0, 3.0, 1.0, 5.0, 1.0], [1e8 + i % 3 for i in range(30)], [float(i) for i in range(9)], np.random.default_rng(0).normal(size=200).tolist()]


def test_statistics_equal_numpy(spark):
    df = spark.createDataFrame(list(enumerate(SERIES)), "k int, v array<double>")
    got = {(r.k, r.statistic): r.value for r in shape_statistics(df, ["k"]).collect()}
    want = {(k, name): value for k, x in enumerate(SERIES) for name, value in measured(x).items()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == (None if value is None else pytest.approx(value, rel=1e-6, abs=1e-7)), key


def test_every_series_feature_and_statistic_once(spark, sf001, tmp_path):
    got = series_shape_extraction(spark, sf001, str(tmp_path)).collect()
    panel = current_train(spark, sf001).toPandas()
    names = [c for c in panel if c.startswith("feature_") and panel[c].dtype == float]
    groups = list(panel.sort_values(spec.TS).groupby(spec.SERIES))
    assert len(got) == len({tuple(r)[:6] for r in got}) == len(groups) * len(names) * 14
    found = {tuple(r)[:6]: r.value for r in got}
    want = {(*key, f, s): v for key, g in groups for f in names for s, v in measured(g[f][np.isfinite(g[f])].tolist()).items()}
    for feature, statistic in {k[4:] for k in want}:
        mine = {k: v for k, v in want.items() if k[4:] == (feature, statistic)}
        known = [v for v in mine.values() if v is not None]
        middle = float(np.median(known)) if known else 0.0
        for k, v in mine.items():
            assert math.isclose(found[k], middle if v is None else v, rel_tol=1e-5, abs_tol=1e-6), k
