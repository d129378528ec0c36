"""Shape of every series: order, runs, peaks and trend of each feature over time.

The rows of a series meet in a single shuffle.  Each of its features becomes one
ordered array of values, at most one per time step, that NumPy measures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.functions.stats import is_finite
from panelspark.operators.ranking import exact_quantiles
from panelspark.session import job_dir, ship_package
from panelspark.sources.panel import current_train

# Values closer to the mean than this are neither above nor below it.
AT_MEAN = 1e-9
# Series that spread less have no autocorrelation and no trend.
NO_SPREAD = 1e-6


STATISTICS = [
    "abs_energy", "mean_abs_change", "quantile_10", "quantile_90", "count_above_mean", "count_below_mean", "longest_run_above_mean",
    "longest_run_below_mean", "mean_crossings", "peaks", "first_max", "first_min", "autocorrelation_1", "trend_slope",
]


def longest_run(flags: np.ndarray) -> int:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return int((edges[1::2] - edges[::2]).max(initial=0))


def shape(v: np.ndarray) -> list[float | None]:
    """The `STATISTICS` of one series, None where undefined."""
    n = len(v)
    if not n:
        return [0.0, None, None, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None, None, None, None]
    # Measured from the first value, the mean of a constant series is exact.
    c = v - (v[0] + (v - v[0]).mean())
    up, down, squares, steps = c > AT_MEAN, c < -AT_MEAN, c @ c, np.diff(v)
    low, high = np.quantile(v, [0.1, 0.9])
    spread = math.sqrt(squares / n) >= NO_SPREAD
    return [
        float((v * v).cumsum()[-1]),
        float(np.abs(steps).mean()) if n > 1 else None,
        float(low),
        float(high),
        float(up.sum()),
        float(down.sum()),
        float(longest_run(up)),
        float(longest_run(down)),
        float((up[1:] != up[:-1]).sum()),
        float(((steps[:-1] > 0) & (steps[1:] < 0)).sum()),
        float(v.argmax() / n),
        float(v.argmin() / n),
        float(c[1:] @ c[:-1] * n / ((n - 1) * squares)) if spread and n > 1 else None,
        float(c @ (np.arange(n) - (n - 1) / 2) * 12 / (n * (float(n) * n - 1))) if spread else 0.0,
    ]


def shape_statistics(series: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, statistic, value) for rows (keys, v) with the ordered values of a series; undefined values are NULL."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch["v"]
            values, ends = v.flatten().to_numpy(zero_copy_only=False), np.cumsum(v.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            with np.errstate(all="ignore"):
                found = [shape(values[start:end]) for start, end in zip([0, *ends], ends)]
            measured = {name: pa.array(column, pa.float64()) for name, column in zip(STATISTICS, zip(*found) if found else [[]] * len(STATISTICS))}
            yield pa.record_batch({k: batch[k] for k in keys} | measured)

    ship_package(series.sparkSession)
    types = [f"`{k}` {series.schema[k].dataType.simpleString()}" for k in keys] + [f"{name} double" for name in STATISTICS]
    return series.select(*keys, "v").mapInArrow(measure, ", ".join(types)).unpivot(keys, STATISTICS, "statistic", "value")


def ordered_series(current: DataFrame, features: list[str]) -> DataFrame:
    """(series keys, feature, v): the finite values of each feature in time order.  Rows travel whole, once for all features."""
    rows = current.groupBy(*spec.SERIES).agg(F.sort_array(F.collect_list(F.struct(spec.TS, *features))).alias("rows"))
    finite = [F.struct(F.lit(f).alias("feature"), F.filter(F.col("rows")[f], is_finite).alias("v")) for f in features]
    return rows.select(*spec.SERIES, F.inline(F.array(*finite)))


def series_shape_extraction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fourteen shape statistics of each series and DOUBLE feature over its finite values, written as a table.

    Statistics that a series leaves undefined take the median of their feature
    over all series, or 0 if no series defines them.
    """
    current = current_train(spark, data_dir)
    keys = [*spec.SERIES, "feature"]
    path = job_dir(spark, "series_shapes", out_dir)
    shape_statistics(ordered_series(current, spec.double_features(current)), keys).write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")

    what = ["feature", "statistic"]
    gaps = measured.where("value is null").select(*what).distinct()
    known = measured.where("value is not null").join(F.broadcast(gaps), what, "left_semi")
    medians = exact_quantiles(known.select(*what, "value"), what, "value", [0.5]).select(*what, F.col("value").alias("median"))
    filled = measured.join(F.broadcast(medians), what, "left").select(*keys, "statistic", F.coalesce("value", "median", F.lit(0.0)).alias("value"))
    filled.write.parquet(f"{path}/statistics")
    return spark.read.parquet(f"{path}/statistics")
