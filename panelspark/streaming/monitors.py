"""Structured Streaming jobs over the panel deliveries and the model scores.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
where it stopped, and writes through `foreachBatch` with outputs named by
batch id: a batch replayed after a failure overwrites its own output instead
of adding to it.  The jobs run with `availableNow`, which processes what is
there and stops; the same queries run continuously with another trigger.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.functions.stats import skill_from_sums
from panelspark.plans.ingest import INGEST_PANEL_TRAIN_SQL, CurrentTable
from panelspark.session import job_dir, stored
from panelspark.sources.panel import CURRENT_TRAIN_SQL, current_train, nan_as_null, read_table, sql_is_nan, table_path

# The step of a row falls due this many days after the epoch below; later arrivals count as late.
DUE_EPOCH = "2024-01-01"
LATE_AFTER_DAYS = 2

# Train rows that one task matches with the scores of a batch.
LABELS_PER_TASK = 500_000


def delivery_stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A table's Parquet files read as a stream, in file order, with the table's schema.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from its data folder, filtered to its name.
    """
    schema = read_table(spark, data_dir, table).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, table)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def stream_train_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Keep a current train table (latest version per id) updated from the delivery stream.

    Each micro-batch quarantines invalid rows and merges the valid ones into
    the stored current table; late rows are merged like any other, since the
    table keeps the latest `ingested_at` whatever the arrival order.  Pass the
    `run_dir` of an earlier run to resume it.
    """
    root = run_dir or job_dir(spark, "stream_train_ingest", out_dir)
    table = CurrentTable(spark, f"{root}/current")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(f"batch_{batch_id}", batch)

    _run(delivery_stream(spark, data_dir, "panel_train").writeStream.foreachBatch(upsert), f"{root}/_progress")
    return table.read()


def running_totals(rows: DataFrame, measure: Callable[[DataFrame], DataFrame], keys: list[str], root: str) -> DataFrame:
    """Totals per `keys` of what `measure` returns for each batch of the stream `rows`, kept up to date below `root`.

    A batch adds its own sums to the totals that the batch before it wrote.
    Both are small, so its cost depends on its own rows alone, and a replayed
    batch writes the same totals again.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Streams turn this off; without it, a few sums would be spread over every shuffle partition.
        session.conf.set("spark.sql.adaptive.enabled", "true")
        found = measure(batch)
        if batch_id:
            found = found.unionByName(session.read.schema(found.schema).parquet(f"{root}/totals/batch={batch_id - 1}"))
        sums = [F.sum(c).alias(c) for c in found.columns if c not in keys]
        found.groupBy(*keys).agg(*sums).write.mode("overwrite").parquet(f"{root}/totals/batch={batch_id}")

    _run(rows.writeStream.foreachBatch(publish), f"{root}/_progress")
    totals = rows.sparkSession.read.parquet(f"{root}/totals")
    return totals.where(F.col("batch") == totals.agg(F.max("batch")).first()[0]).drop("batch")


def stream_skill_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Running holdout skill per model, seed and horizon as model scores stream in.

    Each batch of scores meets the current train rows (target and weight
    present), which are derived and dealt by id once, and adds to the two skill sums per
    (model, seed, horizon).
    """
    root = run_dir or job_dir(spark, "stream_skill_monitor", out_dir)
    labels = current_train(spark, data_dir).where(F.col(spec.TARGET).isNotNull() & F.col(spec.WEIGHT).isNotNull())
    labels = stored(labels.select(spec.ID, spec.HORIZON, spec.TARGET, spec.WEIGHT), "stream_labels")
    parts = 1 + labels.count() // LABELS_PER_TASK
    labels = labels.repartition(parts, spec.ID).persist()
    scores = nan_as_null(delivery_stream(spark, data_dir, "model_scores"))
    scores = scores.where((F.col("split") == "holdout") & F.col("prediction").isNotNull()).drop("split")
    y, p, w = F.col(spec.TARGET), F.col("prediction"), F.col(spec.WEIGHT)

    def skill_sums(batch: DataFrame) -> DataFrame:
        # With as many partitions as the labels have, only the scores of the batch are shuffled.
        batch.sparkSession.conf.set("spark.sql.shuffle.partitions", parts)
        return batch.hint("shuffle_hash").join(labels, spec.ID).groupBy("model", "seed", spec.HORIZON).agg(
            F.count(F.lit(1)).alias("n"), F.sum(w * (y - p) * (y - p)).alias("s"), F.sum(w * y * y).alias("d")
        )

    res = running_totals(scores, skill_sums, ["model", "seed", spec.HORIZON], root)
    labels.unpersist()
    return res.select("model", "seed", spec.HORIZON, F.col("n").cast("long").alias("n"), skill_from_sums("s", "d").alias("skill"))


def stream_late_row_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Rows and late rows per arrival day and code over the delivery stream (every delivered row counts).

    A row is late when it arrives two or more days after its step falls due
    (2024-01-01 plus ts_index days).  The totals have one row per (day, code).
    """
    root = run_dir or job_dir(spark, "stream_late_row_report", out_dir)
    due = F.to_timestamp(F.lit(DUE_EPOCH)) + F.make_interval(days=F.col(spec.TS) + F.lit(LATE_AFTER_DAYS))

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.to_date(spec.INGESTED).alias("arrival_date"), spec.CODE).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(spec.INGESTED) >= due).alias("n_late")
        )

    res = running_totals(delivery_stream(spark, data_dir, "panel_train"), counts, ["arrival_date", spec.CODE], root)
    return res.select("arrival_date", spec.CODE, F.col("n_rows").cast("long"), F.col("n_late").cast("long"))


# ---------------------------------------------------------------- reference SQL

STREAM_TRAIN_INGEST_SQL = INGEST_PANEL_TRAIN_SQL

STREAM_SKILL_MONITOR_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
s AS (SELECT * FROM model_scores WHERE split = 'holdout' AND NOT {sql_is_nan("prediction")} AND prediction IS NOT NULL),
j AS (SELECT model, seed, horizon, y_target AS y, weight AS w, prediction AS p FROM s JOIN cur USING (id)
      WHERE y_target IS NOT NULL AND weight IS NOT NULL),
g AS (SELECT model, seed, horizon, count(*) AS n, sum(w * (y - p) * (y - p)) AS s, sum(w * y * y) AS d FROM j GROUP BY ALL)
SELECT model, seed, horizon, n, CASE WHEN d = 0 OR d IS NULL THEN 0 ELSE sqrt(1 - greatest(0, least(1, s / d))) END AS skill FROM g
"""

STREAM_LATE_ROW_REPORT_SQL = """
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS arrival_date, code, count(*) AS n_rows,
       count(*) FILTER (WHERE ingested_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_days(ts_index + 2)) AS n_late
FROM panel_train GROUP BY ALL
"""
