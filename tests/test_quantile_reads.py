"""Exact quantiles derive their input once, however costly it is."""

from pyspark.sql import functions as F

from panelspark.operators.ranking import exact_quantiles


def test_quantiles_read_their_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def look(i):
        seen.add(1)
        return float(i)

    rows = spark.range(101).select(look.asNondeterministic()("id").alias("x"))
    assert [r["x"] for r in exact_quantiles(rows, [], "x", [0.25, 0.5]).orderBy("q").collect()] == [25.0, 50.0]
    assert seen.value == 101
