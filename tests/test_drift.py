"""Largest gap of two distributions against a direct count."""

import numpy as np
import pytest

from panelspark.plans.dependence import largest_gaps


def test_gap_over_many_buckets_with_ties_and_infinities(spark):
    draw = np.random.default_rng(1)
    x = [[*draw.normal(size=900).round(1), np.inf], [*draw.normal(0.3, 1, 400).round(1), -np.inf]]
    df = spark.createDataFrame([(s, float(v), 1.0 if s else None) for s in (0, 1) for v in x[s]], "side int, x double, y double").repartition(3)
    got = {r.feature: (r.ks, r.n, r.m) for r in largest_gaps(df, ["x", "y"]).collect()}
    ks = max(abs(np.mean(np.array(x[0]) <= v) - np.mean(np.array(x[1]) <= v)) for v in [*x[0], *x[1]])
    assert got == {"x": (pytest.approx(ks), 901, 401), "y": (None, 0, 401)}
