"""Ingest, batch upsert and stream ingest agree on the current table, whatever the order or reruns."""

import datetime as dt
import math

import pytest

from panelspark.plans import ingest
from panelspark.streaming import monitors

SCHEMA = (
    "id string, code string, sub_code string, sub_category string, horizon int, ts_index int, "
    "feature_b double, feature_c double, y_target double, weight double, ingested_at timestamp"
)


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up deliveries: repeats, a later correction, NaN and infinity, and three invalid rows.
ROWS = [
    ("A__s1__alpha__1__1", "A", "s1", "alpha", 1, 1, 1.0, float("nan"), 0.5, 1.0, _t(2)),
    ("A__s1__alpha__1__1", "A", "s1", "alpha", 1, 1, 1.0, float("nan"), 0.5, 1.0, _t(2)),
    ("A__s1__alpha__1__1", "A", "s1", "alpha", 1, 1, 2.0, 3.0, 0.7, 1.0, _t(5)),
    ("A__s1__alpha__1__2", "A", "s1", "alpha", 1, 2, float("inf"), None, None, 0.0, _t(3)),
    ("B__s2__beta__25__2", "B", "s2", "beta", 25, 2, -1.0, 2.0, 1.5, -3.0, _t(3, 5)),
    ("B__s2__beta__25__2", "B", "s2", "beta", 25, 2, -2.0, 2.0, 1.5, None, _t(4)),
    ("B__s2__beta__2__3", "B", "s2", "beta", 2, 3, 0.0, 0.0, 0.0, 1.0, _t(3)),
    ("B__s2__beta__1__0", "B", "s2", "beta", 1, 0, 0.0, 0.0, 0.0, 1.0, _t(3)),
    ("b__s2__beta__1__4", "B", "s2", "beta", 1, 4, 0.0, 0.0, 0.0, 1.0, _t(4)),
]


@pytest.fixture()
def data_dir(spark, tmp_path):
    d = str(tmp_path / "data")
    spark.createDataFrame(ROWS, SCHEMA).coalesce(1).write.parquet(f"{d}/panel_train.parquet")
    return d


def _rows(df):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[d["id"]] = tuple("nan" if isinstance(v, float) and math.isnan(v) else v for k, v in sorted(d.items()))
    return out


def test_current_table(spark, data_dir, tmp_path):
    got = ingest.ingest_panel_train(spark, data_dir, str(tmp_path / "out"))
    rows = {r["id"]: r for r in got.collect()}
    assert set(rows) == {"A__s1__alpha__1__1", "A__s1__alpha__1__2", "B__s2__beta__25__2"}
    assert rows["A__s1__alpha__1__1"]["feature_b"] == 2.0
    assert rows["A__s1__alpha__1__2"]["feature_b"] == float("inf")
    assert rows["B__s2__beta__25__2"]["weight"] is None
    assert got.columns == spark.read.parquet(f"{data_dir}/panel_train.parquet").columns


def test_upsert_any_order_rerun_and_resume(spark, data_dir, tmp_path):
    expected = _rows(ingest.ingest_panel_train(spark, data_dir, str(tmp_path / "a")))
    days = ["2024-01-05", "2024-01-02", "2024-01-04", "2024-01-03"]
    assert _rows(ingest.upsert_train_deliveries(spark, data_dir, days=days, table_root=str(tmp_path / "b"))) == expected
    # resume after a stop between batches, with one batch merged twice
    root = str(tmp_path / "c")
    ingest.upsert_train_deliveries(spark, data_dir, days=["2024-01-04", "2024-01-02"], table_root=root)
    table = ingest.CurrentTable(spark, root)
    table.merge("2024-01-04", ingest.day_batch(spark.read.parquet(f"{data_dir}/panel_train.parquet"), "2024-01-04"))
    assert _rows(ingest.upsert_train_deliveries(spark, data_dir, table_root=root)) == expected
    assert table.quarantine().count() == 3


def test_stream_ingest_matches_and_restarts(spark, data_dir, tmp_path):
    expected = _rows(ingest.ingest_panel_train(spark, data_dir, str(tmp_path / "a")))
    run = str(tmp_path / "s")
    assert _rows(monitors.stream_train_ingest(spark, data_dir, run_dir=run)) == expected
    assert _rows(monitors.stream_train_ingest(spark, data_dir, run_dir=run)) == expected


def test_test_panel_with_target_fails(spark, tmp_path):
    d = str(tmp_path / "t")
    spark.createDataFrame(ROWS, SCHEMA).coalesce(1).write.parquet(f"{d}/panel_test.parquet")
    out = tmp_path / "never"
    with pytest.raises(ValueError):
        ingest.ingest_panel_test(spark, d, str(out))
    assert not out.exists()
