"""Streamed totals over several files, and their resumption."""

from pyspark.sql import functions as F

from panelspark.streaming.monitors import running_totals


def test_totals_grow_batch_by_batch_and_go_on_after_a_restart(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "run")

    def add(rows):
        spark.createDataFrame(rows, "k string, v long").coalesce(1).write.mode("append").parquet(source)

    def totals():
        stream = spark.readStream.schema("k string, v long").option("maxFilesPerTrigger", 1).parquet(source)
        found = running_totals(stream, lambda batch: batch.groupBy("k").agg(F.sum("v").alias("v")), ["k"], root)
        return {r["k"]: r["v"] for r in found.collect()}

    add([("a", 1), ("b", 2), (None, 7)])
    add([("a", 10)])
    assert totals() == {"a": 11, "b": 2, None: 7}
    assert totals() == {"a": 11, "b": 2, None: 7}
    add([("b", 5), ("c", 1)])
    assert totals() == {"a": 11, "b": 7, "c": 1, None: 7}
    # One small file a batch, whatever the number of shuffle partitions.
    assert len(list((tmp_path / "run" / "totals").glob("*/*.parquet"))) == 3
