"""Ingest jobs: validate raw deliveries, quarantine bad rows, keep the current version of each id.

Train rows arrive in arrival order, with identical repeats and later
corrections of an id.  The current table keeps, per id, the row with the
latest `ingested_at`; NaN becomes NULL once; infinities and unusual weights
and targets are kept as delivered.  Rows with an impossible horizon or step,
or an id that does not spell out their keys, go to a quarantine table with
the reason instead.

Every job writes below a fresh run folder (see `panelspark.session.job_dir`)
and returns its main table read back from storage.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.session import job_dir
from panelspark.sources.panel import PANEL_DOUBLE_COLUMNS, current_rows, invalid_reason, latest_per_id, nan_as_null, read_table, split_valid, sql_is_nan


def _write_report(spark: SparkSession, path: str, report: dict) -> None:
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string").coalesce(1).write.mode("error").text(path)


def delivery_counts(raw: DataFrame) -> dict:
    """Counts of delivered rows, identical repeats and superseded versions, in one aggregation pass."""
    per_version = raw.groupBy(spec.ID, spec.INGESTED).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_version.groupBy(spec.ID).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    r = per_id.agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
        F.sum(F.col("_versions") - 1).alias("superseded_versions"),
    ).first()
    versions = int(r["ids"] or 0) + int(r["superseded_versions"] or 0)
    return {
        "rows": int(r["rows"] or 0),
        "distinct_ids": int(r["ids"] or 0),
        "repeated_rows": int(r["rows"] or 0) - versions,
        "superseded_versions": int(r["superseded_versions"] or 0),
    }


def ingest_panel(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Validate, quarantine and keep the latest version per id; write current/, quarantine/ and report/."""
    valid, bad = split_valid(raw)
    bad.write.mode("error").parquet(f"{out}/quarantine")
    report = delivery_counts(valid)
    current_rows(valid).write.mode("error").parquet(f"{out}/current")
    report["quarantined_rows"] = spark.read.parquet(f"{out}/quarantine").count()
    _write_report(spark, f"{out}/report", report)
    return spark.read.parquet(f"{out}/current")


def ingest_panel_train(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current train panel from raw deliveries: latest version per id, NaN as NULL, invalid rows quarantined."""
    raw = read_table(spark, data_dir, "panel_train")
    return ingest_panel(spark, raw, job_dir(spark, "ingest_panel_train", out_dir))


def ingest_panel_test(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current test panel; fails before writing anything if the input carries a target or weight."""
    raw = read_table(spark, data_dir, "panel_test")
    leaked = [c for c in (spec.TARGET, spec.WEIGHT) if c in raw.columns]
    if leaked:
        raise ValueError(f"test input must not carry {leaked}")
    return ingest_panel(spark, raw, job_dir(spark, "ingest_panel_test", out_dir))


# ---------------------------------------------------------------- batch upserts


def delivery_days(raw: DataFrame) -> list[str]:
    """The arrival days (UTC dates of ingested_at) present; one row per day reaches the driver."""
    return [str(r[0]) for r in raw.select(F.to_date(spec.INGESTED).alias("d")).distinct().orderBy("d").collect()]


def day_batch(raw: DataFrame, day: str) -> DataFrame:
    """Rows that arrived on one UTC day, as a range predicate on ingested_at (pushed to the scan)."""
    lo = F.to_timestamp(F.lit(day))
    return raw.where((F.col(spec.INGESTED) >= lo) & (F.col(spec.INGESTED) < lo + F.expr("INTERVAL 1 DAY")))


class CurrentTable:
    """A stored current table keyed by id, kept as merged batches plus compacted versions.

    Each merged batch is written under its own name (rewriting a batch
    replaces it, so a rerun never doubles rows); the commit log lists the
    batches that are in.  Reading compacts: per id, the row with the latest
    `ingested_at` over every committed batch and the last compacted version,
    so the merge order never matters and a row never replaces a later one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> list[dict]:
        try:
            rows = self.spark.read.text(f"{self.root}/_commits").collect()
        except AnalysisException:
            return []
        return [json.loads(r[0]) for r in rows]

    def committed(self) -> set[str]:
        return {c["batch"] for c in self._log() if "batch" in c}

    def merge(self, name: str, rows: DataFrame) -> None:
        """Merge one batch of delivered rows in one write: valid rows (NaN as NULL) go in,
        invalid ones to the batch's quarantine with their reason."""
        _tag(rows).write.mode("overwrite").partitionBy("state").parquet(f"{self.root}/batches/batch={name}")
        self._commit([name])

    def merge_days(self, raw: DataFrame, days: list[str]) -> None:
        """Merge several arrival days in one write, each day a batch of its own.

        Dynamic partition overwrite replaces exactly the written days, so a
        rerun replaces them and a write cut off before its commit is ignored
        on read and redone on resume.
        """
        if not days:
            return
        lo, hi = F.to_timestamp(F.lit(min(days))), F.to_timestamp(F.lit(max(days))) + F.expr("INTERVAL 1 DAY")
        ts = F.col(spec.INGESTED)
        rows = raw.where((ts >= lo) & (ts < hi))
        rows = rows.where(F.to_date(ts).cast("string").isin(days))
        tagged = _tag(rows).withColumn("batch", F.to_date(ts).cast("string"))
        (
            tagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "state")
            .parquet(f"{self.root}/batches")
        )
        self._commit(days)

    def _commit(self, names: list[str]) -> None:
        entries = [(json.dumps({"batch": n}),) for n in names]
        self.spark.createDataFrame(entries, "c string").coalesce(1).write.mode("append").text(f"{self.root}/_commits")

    def _batches(self) -> DataFrame:
        """Rows of committed batches only; a batch cut off before its commit is never read."""
        names = sorted(self.committed())
        if not names:
            raise ValueError(f"no batch committed under {self.root}")
        rows = self.spark.read.option("mergeSchema", "false").parquet(f"{self.root}/batches")
        return rows.where(F.col("batch").cast("string").isin(names))

    def read(self) -> DataFrame:
        rows = self._batches().where(F.col("state") == "valid")
        return latest_per_id(rows.drop("batch", "state", "reason"))

    def quarantine(self) -> DataFrame:
        return self._batches().where(F.col("state") == "quarantine").drop("state")

    def compact(self, version: str) -> DataFrame:
        """Write the current rows once as a version of their own and return them read back."""
        path = f"{self.root}/versions/{version}"
        self.read().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def upsert_train_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: list[str] | None = None,
    table_root: str | None = None,
    days_per_write: int = 31,
) -> DataFrame:
    """Merge train deliveries day by day into a stored current table; reruns and resumes change nothing.

    `days` gives the merge order (any order gives the same table); with
    `table_root` an existing table is resumed: batches already committed
    are skipped, and a batch merged again simply replaces itself.  Pending
    days are merged `days_per_write` at a time, one write and one commit
    each, which bounds the files a task writes and the work a stop can lose.
    """
    raw = read_table(spark, data_dir, "panel_train")
    root = table_root or job_dir(spark, "upsert_train_deliveries", out_dir)
    table = CurrentTable(spark, root)
    done = table.committed()
    pending = [d for d in (days or delivery_days(raw)) if d not in done]
    for i in range(0, len(pending), days_per_write):
        table.merge_days(raw, pending[i : i + days_per_write])
    return table.compact("final")


def _tag(rows: DataFrame) -> DataFrame:
    """Delivered rows with NaN as NULL, the reason a row is invalid, and its state (valid or quarantine)."""
    tagged = nan_as_null(rows).withColumn("reason", invalid_reason(rows))
    return tagged.withColumn("state", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))


# ---------------------------------------------------------------- reference SQL


def _current_valid_sql(table: str, cols: list[str]) -> str:
    repl = ", ".join(f"CASE WHEN {sql_is_nan(c)} THEN NULL ELSE {c} END AS {c}" for c in cols)
    return f"""
SELECT * FROM (SELECT * REPLACE ({repl}, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM {table}
               WHERE horizon IN (1, 3, 10, 25) AND ts_index >= 1
                 AND id = concat_ws('__', code, sub_code, sub_category, horizon::VARCHAR, ts_index::VARCHAR))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
"""


INGEST_PANEL_TRAIN_SQL = _current_valid_sql("panel_train", PANEL_DOUBLE_COLUMNS)
INGEST_PANEL_TEST_SQL = _current_valid_sql("panel_test", [c for c in PANEL_DOUBLE_COLUMNS if c not in (spec.TARGET, spec.WEIGHT)])
UPSERT_TRAIN_DELIVERIES_SQL = INGEST_PANEL_TRAIN_SQL
