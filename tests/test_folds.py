"""Walk-forward and purged folds against bounds worked out by hand."""

import pytest

from panelspark.operators import validation as v


def bounds(folds):
    return [(f.fold, f.train_lo, f.train_hi, f.val_lo, f.val_hi) for f in folds]


def test_walk_forward_folds_end_at_the_last_step():
    expanding = v.group_time_folds_positions(20, test_size=4, n_splits=3, gap=2, max_horizon=2)
    assert bounds(expanding) == [(0, 0, 5, 8, 11), (1, 0, 9, 12, 15), (2, 0, 13, 16, 19)]
    rolling = v.group_time_folds_positions(20, test_size=4, n_splits=3, gap=2, window="rolling", train_size=5, max_horizon=2)
    assert bounds(rolling) == [(0, 1, 5, 8, 11), (1, 5, 9, 12, 15), (2, 9, 13, 16, 19)]


def test_folds_without_training_steps_are_left_out():
    assert bounds(v.group_time_folds_positions(10, test_size=4, n_splits=3, gap=2, max_horizon=2)) == [(2, 0, 3, 6, 9)]
    assert v.group_time_folds_positions(0, max_horizon=5) == []


def test_short_embargo_warns():
    with pytest.warns(UserWarning, match="embargo"):
        v.group_time_folds_positions(20, test_size=4, n_splits=1, gap=2, max_horizon=3)


def test_purged_folds_leave_a_gap():
    assert bounds(v.purged_folds_positions(40, n_splits=3, gap=3)) == [(0, 0, 9, 13, 22), (1, 0, 19, 23, 32), (2, 0, 29, 33, 39)]
    assert bounds(v.purged_folds_positions(40, n_splits=3, gap=3, max_train_size=12))[2] == (2, 18, 29, 33, 39)
    assert bounds(v.purged_folds_positions(40, n_splits=3, gap=12)) == [(0, 0, 9, 22, 31), (1, 0, 19, 32, 39)]


def test_rows_fall_into_folds_by_step_value(spark):
    steps = spark.createDataFrame([(i, 10 * i) for i in range(20)], "pos int, ts_index int")
    folds = v.fold_table(spark, steps, v.group_time_folds_positions(20, test_size=4, n_splits=2, gap=2, max_horizon=2))
    assert sorted(map(tuple, folds.collect())) == [(0, 0, 90, 120, 150), (1, 0, 130, 160, 190)]
    got = {(r.fold, r.side, r.ts_index) for r in v.rows_in_folds(steps.select("ts_index"), folds).collect()}
    want = {(f, "train", t) for f, hi in ((0, 90), (1, 130)) for t in range(0, hi + 1, 10)}
    assert got == want | {(f, "val", t) for f, lo in ((0, 120), (1, 160)) for t in range(lo, lo + 40, 10)}
