"""Least squares per group against NumPy."""

import numpy as np
import pytest

from panelspark.operators.linear import fit_ols, fit_ols_in_ranges


def test_slopes_of_each_group_around_a_large_level(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(1e4, 1, size=(4000, 2))
    y = x @ [2.0, -3.0] + draw.normal(size=4000)
    df = spark.createDataFrame([(i % 2, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))], "g int, a double, b double, y double").repartition(4).localCheckpoint()
    got = {r.g: r for r in fit_ols(df, ["g"], ["a", "b"], "y").collect()}
    for g in (0, 1):
        mine = np.arange(4000) % 2 == g
        slopes = np.linalg.lstsq(x[mine] - x[mine].mean(0), y[mine] - y[mine].mean(), rcond=None)[0]
        assert (got[g].n_fit, got[g].b_a, got[g].b_b) == (2000, pytest.approx(slopes[0]), pytest.approx(slopes[1]))


def test_overlapping_ranges_share_one_pass(spark):
    random = np.random.default_rng(5)
    rows = [(t, float(a), float(b), float(3 * a - b + t % 7)) for t, (a, b) in enumerate(random.normal(size=(60, 2)))]
    df = spark.createDataFrame(rows, "t int, a double, b double, y double").repartition(3)
    ranges = [("x", 0, 0, 29), ("x", 1, 0, 44), ("y", 0, 10, 29), ("y", 1, 25, 44), ("y", 2, 70, 80)]
    table = spark.createDataFrame(ranges, "window string, fold int, low int, high int")
    got = {(r.window, r.fold): r for r in fit_ols_in_ranges(df, "t", table, ["window", "fold"], ["a", "b"], "y").collect()}
    assert sorted(got) == [("x", 0), ("x", 1), ("y", 0), ("y", 1)]
    for window, fold, low, high in ranges[:4]:
        t, a, b, y = np.array(rows[low : high + 1]).T
        want = np.linalg.lstsq(np.column_stack([np.ones(len(t)), a, b]), y, rcond=None)[0]
        found = got[window, fold]
        assert found.n_fit == high - low + 1
        assert [found.b0, found.b_a, found.b_b] == pytest.approx(list(want))
