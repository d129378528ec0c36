"""Seeded entity samples and the normality tests on per-column samples."""

import math
import os

import duckdb
import numpy as np
import pytest

from panelspark.plans import sampling
from panelspark.sources.panel import CURRENT_TRAIN_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_entities_keeps_every_current_row_of_chosen_entities(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = sampling.sample_entities(spark, d, n=7, seed=3).collect()
    ents = {(r["code"], r["sub_code"], r["sub_category"]) for r in got}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW panel_train AS SELECT * FROM read_parquet('{d}/panel_train.parquet')")
    n_ents = con.execute(f"WITH {CURRENT_TRAIN_SQL} SELECT count(*) FROM (SELECT DISTINCT code, sub_code, sub_category FROM cur)").fetchone()[0]
    assert len(ents) == min(7, n_ents)
    want = con.execute(f"WITH {CURRENT_TRAIN_SQL} SELECT id, code, sub_code, sub_category FROM cur").fetchall()
    want_ids = sorted(r[0] for r in want if (r[1], r[2], r[3]) in ents)
    got_ids = sorted(r["id"] for r in got)
    assert got_ids == want_ids


def test_sample_entities_is_fixed_by_the_seed_and_capped_by_the_universe(spark, sf001):
    a = sorted(r["id"] for r in sampling.sample_entities(spark, sf001, n=5, seed=11).collect())
    b = sorted(r["id"] for r in sampling.sample_entities(spark, sf001, n=5, seed=11).collect())
    assert a == b
    everything = sampling.sample_entities(spark, sf001, n=10**9, seed=1)
    assert everything.count() == everything.select("id").distinct().count()


def test_column_samples_cap_each_column(spark, sf001):
    from panelspark.sources.panel import current_train

    cur = current_train(spark, sf001)
    s = sampling.column_samples(cur, ["feature_b", "y_target"], size=100, seed=5)
    counts = {r["feature"]: r["n"] for r in s.groupBy("feature").count().withColumnRenamed("count", "n").collect()}
    assert counts == {"feature_b": 100, "y_target": 100}
    small = sampling.column_samples(cur, ["feature_b"], size=10**7, seed=5).count()
    assert small == cur.where("feature_b IS NOT NULL AND NOT isnan(feature_b)").count()


def test_shapiro_accepts_normal_and_rejects_skewed():
    rng = np.random.default_rng(0)
    w, p = sampling.shapiro_wilk(rng.normal(size=2000))
    assert 0.99 < w <= 1.0 and p > 0.01
    w, p = sampling.shapiro_wilk(rng.exponential(size=2000))
    assert w < 0.95 and p < 1e-6


def test_shapiro_on_a_classic_small_sample():
    # Weights of eleven men from the original Shapiro-Wilk paper; W is about 0.79 and normality is rejected at 1%.
    x = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], dtype=float)
    w, p = sampling.shapiro_wilk(x)
    assert abs(w - 0.79) < 0.01
    assert p < 0.01


def test_anderson_statistic_grows_away_from_normal():
    rng = np.random.default_rng(1)
    a_norm = sampling.anderson_darling(rng.normal(size=5000))
    a_unif = sampling.anderson_darling(rng.uniform(size=5000))
    assert a_norm < 0.787
    assert a_unif > 10 * 1.092


def test_normality_reports_cover_every_double_feature_and_the_target(spark, sf001):
    from panelspark import spec
    from panelspark.sources.panel import current_train

    want = set(spec.double_features(current_train(spark, sf001))) | {"y_target"}
    ad = {r["feature"]: r for r in sampling.normality_anderson(spark, sf001).collect()}
    sw = {r["feature"]: r for r in sampling.normality_shapiro(spark, sf001).collect()}
    assert set(ad) == want and set(sw) == want
    for r in sw.values():
        assert r["n"] <= 5000
        assert r["w"] is None or math.isnan(r["w"]) or 0 < r["w"] <= 1


def test_package_is_shipped_to_python_workers_once(spark):
    import os
    import zipfile

    from panelspark.session import _SHIPPED, checkpoint_dir, ship_package

    ship_package(spark)
    ship_package(spark)
    assert spark.sparkContext.applicationId in _SHIPPED
    base = checkpoint_dir(spark).removeprefix("file:")
    zips = [f for f in os.listdir(os.path.join(base, "_pyfiles")) if f.endswith(".zip")]
    assert len(zips) == 1
    with zipfile.ZipFile(os.path.join(base, "_pyfiles", zips[0])) as z:
        assert "panelspark/session.py" in z.namelist()
