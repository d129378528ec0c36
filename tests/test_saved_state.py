"""Cleaning runs that use the state or the table of an earlier run."""

import os

import pytest
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.operators.ranking import exact_quantiles
from panelspark.plans import cleaning, features
from panelspark.sources.panel import read_table


@pytest.fixture
def panel(spark, sf001, tmp_path):
    folder = str(tmp_path / "panel")
    for name in ("panel_train", "panel_test"):
        read_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_second_call_builds_nothing(spark, panel, tmp_path):
    out = str(tmp_path / "out")
    first = cleaning.load_or_build_processed(spark, panel, out)
    runs = os.listdir(f"{out}/preprocess")
    again = cleaning.load_or_build_processed(spark, panel, out)
    assert os.listdir(f"{out}/preprocess") == runs and len(runs) == 1
    assert sorted(r.id for r in first.select("id").collect()) == sorted(r.id for r in again.select("id").collect())
    assert first.where("scoring").count() == first.count() > 0


def test_changed_train_data_does_not_alter_test_codes(spark, sf001, panel, tmp_path):
    out = str(tmp_path / "out")
    cleaning.preprocess_train(spark, panel, out)
    codes = ["id", "code_encoded", "sub_code_encoded", "feature_a_encoded"]
    before = sorted(map(tuple, cleaning.preprocess_test(spark, panel, out).select(*codes).collect()))
    read_table(spark, sf001, "panel_train").where(F.col(spec.CODE) > "m").write.mode("overwrite").parquet(f"{panel}/panel_train.parquet")
    assert sorted(map(tuple, cleaning.preprocess_test(spark, panel, out).select(*codes).collect())) == before


def test_failed_contract_stops_the_job(spark, panel, tmp_path):
    train = read_table(spark, panel, "panel_train").drop(spec.TARGET, spec.WEIGHT)
    train.write.mode("overwrite").parquet(f"{panel}/panel_test.parquet")
    with pytest.raises(cleaning.ContractViolation, match="disjoint_ids"):
        cleaning.preprocess_test(spark, panel, str(tmp_path / "out"))


def test_quantiles_with_infinite_ends(spark):
    inf = float("inf")
    rows = [("a", -inf), ("a", 1.0), ("b", inf), ("b", inf), ("c", 1.0), ("c", 4.0)]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", [0.5]).collect()
    assert {r.g: r.x for r in got} == {"a": -inf, "b": inf, "c": 2.5}


def test_bundles_have_their_columns(spark, sf001):
    assert len(features.advanced_feature_bundle(spark, sf001).columns) - 2 == 56
    assert len(features.enhanced_feature_bundle(spark, sf001).columns) - 2 == 109
