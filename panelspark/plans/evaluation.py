"""Holdout evaluation reports over the current train rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.operators.features import series_window
from panelspark.operators.validation import skill_rollup
from panelspark.sources.panel import CURRENT_TRAIN_SQL, current_train, holdout_threshold


def mean_reversion_skill(spark: SparkSession, data_dir: str, window: int = 10, fraction: float = 0.88) -> DataFrame:
    """How much skill a mean-reversion rule has on the holdout.

    Per series, predict the trailing `window`-row mean of feature_al minus its
    current value (0 if either is missing), keep the holdout steps after
    round(fraction x largest step) with a target and a weight, and report
    weighted skill per horizon plus a pooled row with horizon NULL.
    """
    cur = current_train(spark, data_dir)
    thr = holdout_threshold(cur, fraction)
    roll = F.avg("feature_al").over(series_window().rowsBetween(1 - window, 0))
    pred = F.coalesce(roll - F.col("feature_al"), F.lit(0.0))
    scored = (
        cur.select(*spec.SERIES, spec.TS, "feature_al", spec.TARGET, spec.WEIGHT)
        .withColumn("prediction", pred)
        .where((F.col(spec.TS) > thr) & F.col(spec.TARGET).isNotNull() & F.col(spec.WEIGHT).isNotNull())
    )
    out = skill_rollup(scored, [spec.HORIZON])
    return out.select(spec.HORIZON, F.col("n").cast("long").alias("n_rows"), "skill")


MEAN_REVERSION_SKILL_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
thr AS (SELECT round(0.88 * max(ts_index)) AS t FROM cur),
pred AS (
  SELECT horizon, ts_index, y_target, weight,
         coalesce(avg(feature_al) OVER (PARTITION BY code, sub_code, sub_category, horizon ORDER BY ts_index
                                        ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) - feature_al, 0) AS p
  FROM cur
), kept AS (
  SELECT * FROM pred WHERE ts_index > (SELECT t FROM thr) AND y_target IS NOT NULL AND weight IS NOT NULL
)
SELECT horizon, count(*) AS n_rows,
       CASE WHEN sum(weight * y_target * y_target) = 0 THEN 0
            ELSE sqrt(1 - greatest(0, least(1, sum(weight * (y_target - p) ^ 2) / sum(weight * y_target * y_target)))) END AS skill
FROM kept GROUP BY ROLLUP (horizon)
"""
