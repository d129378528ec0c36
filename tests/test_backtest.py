"""Learners on walk-forward folds, and the screened panel, by their laws."""

import os

import pytest
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.plans import screening
from panelspark.sources.panel import current_train


def test_screened_panel_keeps_surviving_features_and_series(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    got = screening.screened_panel_job(spark, folder, str(tmp_path))
    manifest = spark.read.parquet(os.path.join(tmp_path, "feature_screening", os.listdir(tmp_path / "feature_screening")[0]))
    kept = {r.feature for r in manifest.where("kept").collect()}
    current = current_train(spark, folder)
    long_enough = current.groupBy(*spec.SERIES).count().where("count >= 5").drop("count")
    ids = current.join(long_enough, spec.SERIES, "left_semi").select("id", *kept)
    assert kept and got.count() == ids.count() * len(kept)
    feature = min(kept)
    assert got.where(F.col("feature") == feature).select("id", "value").exceptAll(ids.select("id", feature)).count() == 0
