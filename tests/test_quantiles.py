"""Exact quantiles of many columns, also when their cut points are poor."""

import numpy as np
import pytest

from panelspark.operators import quantiles
from panelspark.operators.ranking import exact_quantiles


@pytest.mark.parametrize("margin", [5.0, -0.5])
def test_quantiles_equal_numpy(spark, monkeypatch, margin):
    monkeypatch.setattr(quantiles, "SAMPLE_ROWS", 100)
    monkeypatch.setattr(quantiles, "MARGIN", margin)
    draw = np.random.default_rng(3)
    values = {"a": draw.normal(size=(3000, 2)).round(1), "b": draw.normal(size=(7, 2)), "c": draw.exponential(size=(800, 2))}
    rows = [(g, float(x), None if y > 1 else float(y)) for g, v in values.items() for x, y in v]
    df = spark.createDataFrame([*rows, ("d", 1.0, None), (None, 5.0, 5.0)], "g string, x double, y double").repartition(3).localCheckpoint()
    got = {(r.g, r.column, r.q): (r.n, r.value) for r in quantiles.column_quantiles(df, ["g"], ["x", "y"], [0.1, 0.5, 1.0]).collect()}
    want = {}
    for g in values:
        for i, c in enumerate("xy", 1):
            v = [r[i] for r in rows if r[0] == g and r[i] is not None]
            want |= {(g, c, q): (len(v), pytest.approx(np.quantile(v, q))) for q in (0.1, 0.5, 1.0)}
    assert got == want | {("d", "x", q): (1, 1.0) for q in (0.1, 0.5, 1.0)}


def test_groups_may_be_named_like_the_result(spark):
    df = spark.createDataFrame([("a", "u", 1.0), ("a", "u", 2.0), ("b", "v", 5.0)], "column string, value string, x double")
    got = exact_quantiles(df, ["column", "value"], "x", [0.5]).collect()
    assert {(r.column, r.value, r.x) for r in got} == {("a", "u", 1.5), ("b", "v", 5.0)}
