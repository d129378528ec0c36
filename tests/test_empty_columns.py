"""Reports over a panel with empty columns and, in one case, a single step."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.plans import dependence, profiling, screening
from panelspark.sources.panel import read_table

EMPTY, EMPTY_IN_TEST, FIRST_HALF, SECOND_HALF = "feature_b", "feature_c", "feature_d", "feature_e"


@pytest.fixture(scope="module")
def panel(spark, sf001, tmp_path_factory):
    """A small panel: one feature never filled, one missing from the test table, two that never occur together."""
    folder = str(tmp_path_factory.mktemp("panel"))
    train, test = read_table(spark, sf001, "panel_train"), read_table(spark, sf001, "panel_test")
    nothing, odd = F.lit(None).cast("double"), F.col(spec.TS) % 2 == 1
    train = train.withColumns({EMPTY: nothing, FIRST_HALF: F.when(odd, F.col(FIRST_HALF)), SECOND_HALF: F.when(~odd, F.col(SECOND_HALF))})
    train.write.parquet(f"{folder}/panel_train.parquet")
    test.withColumns({EMPTY: nothing, EMPTY_IN_TEST: nothing}).write.parquet(f"{folder}/panel_test.parquet")
    return folder


@pytest.fixture(scope="module")
def one_step(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("one_step"))
    train = read_table(spark, sf001, "panel_train")
    train.where(F.col(spec.TS) == train.agg(F.max(spec.TS)).first()[0]).write.parquet(f"{folder}/panel_train.parquet")
    return folder


@pytest.mark.parametrize(
    "report,name",
    [
        (profiling.describe_moments, "column"),
        (dependence.target_correlation_rank, "feature"),
        (dependence.pearson_vs_spearman, "feature"),
        (dependence.mean_shift_drift, "feature"),
        (dependence.ks_drift, "feature"),
        (dependence.feature_clusters_ward, "feature"),
    ],
)
def test_empty_columns_keep_their_row(spark, panel, report, name):
    rows = {r[name]: r for r in report(spark, panel).collect()}
    features = [c for c in read_table(spark, panel, "panel_train").columns if c.startswith("feature_") and c not in ("feature_a", "feature_ch")]
    assert set(features) <= set(rows)
    values = [v for k, v in rows[EMPTY].asDict().items() if k in ("mean", "corr", "pearson", "spearman", "shift", "ks", "p_value")]
    assert values == [None] * len(values)


def test_drift_of_a_column_missing_on_one_side(spark, panel):
    ks = {r.feature: r for r in dependence.ks_drift(spark, panel).collect()}
    shift = {r.feature: r for r in dependence.mean_shift_drift(spark, panel).collect()}
    assert ks[EMPTY_IN_TEST].ks is None and shift[EMPTY_IN_TEST].train_mean is not None and shift[EMPTY_IN_TEST].shift is None
    assert ks["feature_f"].ks is not None


def test_features_that_never_meet(spark, panel):
    pairs = {(r.feature_1, r.feature_2): r for r in dependence.pairwise_correlation(spark, panel).collect()}
    assert pairs[FIRST_HALF, SECOND_HALF]["corr"] is None
    assert pairs["feature_f", "feature_g"]["corr"] is not None
    assert screening.redundant_feature_pruning(spark, panel).count() >= 0
    assert dependence.period_correlation_shift(spark, panel).count() >= 0


def test_one_step_has_no_autocorrelation(spark, one_step):
    assert dependence.target_mean_acf(spark, one_step).count() == 0


def test_correlations_equal_numpy(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, rng.gauss(0, 1), rng.gauss(5, 2) if i % 3 else None, float(i % 7)) for i in range(200)]
    from panelspark.operators.correlation import pairwise_corr

    got = {(r.feature_1, r.feature_2): r for r in pairwise_corr(spark.createDataFrame(rows, "i int, x double, y double, z double"), ["x", "y", "z"]).collect()}
    table = np.array([[math.nan if v is None else v for v in r[1:]] for r in rows])
    for (a, b), (i, j) in {("x", "y"): (0, 1), ("x", "z"): (0, 2), ("y", "z"): (1, 2)}.items():
        both = ~np.isnan(table[:, i]) & ~np.isnan(table[:, j])
        assert got[a, b].n_pairs == both.sum()
        assert got[a, b]["corr"] == pytest.approx(np.corrcoef(table[both, i], table[both, j])[0, 1])
