"""The feature bundle: how often its rows travel, and its cross-section ranks."""

import math

from panelspark import spec
from panelspark.operators.features import cross_section_ranks
from panelspark.plans.features import ADVANCED_FEATURES, context_features


def test_rows_travel_once_to_their_cross_section_and_once_to_their_series(spark):
    columns = [*ADVANCED_FEATURES, "feature_bz"]
    rows = [(f"a__b__c__1__{t}", "a", "b", "c", 1, t, *[float(t + i) for i in range(len(columns))]) for t in range(12)]
    schema = f"{spec.ID} string, {spec.CODE} string, {spec.SUB_CODE} string, {spec.SUB_CATEGORY} string, {spec.HORIZON} int, {spec.TS} int, "
    df = spark.createDataFrame(rows, schema + ", ".join(f"{c} double" for c in columns))
    out = context_features(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    last = out.where(f"{spec.TS} = 11").first()
    assert last.feature_al == 11.0 and last.feature_al_lag3 == 8.0 and last.feature_al_roll5 == 9.0 and last.feature_al_rk == 1.0


def test_ranks_share_ties_and_leave_gaps_out(spark):
    values = {(1, 1): [3.0, 1.0, 3.0, None, math.inf], (1, 2): [None, None], (2, 1): [5.0], (2, 2): [-0.0, 0.0, math.nan, math.nan, -1.0]}
    rows = [(f"{h}-{t}-{i}", h, t, x) for (h, t), xs in values.items() for i, x in enumerate(xs)]
    got = {r.id: r.x_rk for r in cross_section_ranks(spark.createDataFrame(rows, "id string, horizon int, ts_index int, x double"), ["x"]).collect()}
    assert [got[f"1-1-{i}"] for i in range(5)] == [0.625, 0.25, 0.625, None, 1.0]
    assert [got[f"1-2-{i}"] for i in range(2)] == [None, None]
    assert got["2-1-0"] == 1.0
    # zeros of either sign are equal, and so are values that are not a number, which come last
    assert [got[f"2-2-{i}"] for i in range(5)] == [0.5, 0.5, 0.9, 0.9, 0.2]
