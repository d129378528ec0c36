"""Feature screening: exclusion rules measured over series, and the screening job.

A series is one (code, sub_code, sub_category, horizon) in time order, holding
only its finite values: gaps are removed before lagging, so "consecutive"
means consecutive among the values present.  Every per-series rule reads one
table of per-(series, feature) statistics, built by one shuffle of the long
panel on (series, feature); the medians over series are exact and bucketed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.functions.stats import centred, is_finite, safe_corr
from panelspark.operators.correlation import pairwise_corr
from panelspark.operators.ranking import exact_quantiles
from panelspark.operators.reshape import long
from panelspark.plans.profiling import short_series_flags
from panelspark.session import job_dir
from panelspark.sources.panel import CURRENT_TRAIN_SQL, current_train, typical_levels

NEAR_CONSTANT_STD = 1e-6
WHITE_NOISE_MAX = 0.05
TREND_MIN = 0.95
SPARSE_SHARE = 0.5
SMOOTHED_MIN = 0.98
SMOOTH_WINDOW = 5
LEAKAGE_MIN = 0.90
LEAKAGE_PAIRS = 100
REDUNDANT_MIN = 0.95
SHARE_OF_SERIES = 0.5
# autocorrelation rule: too high above both upper bounds, passing above both lower bounds
ACF_LAG1_MAX, ACF_LAG2_MAX = 0.95, 0.90
ACF_LAG1_MIN, ACF_LAG2_MIN = 0.05, 0.02


def series_statistics(cur: DataFrame, feats: list[str], levels: dict[str, float] | None = None) -> DataFrame:
    """Per (series, feature): counts, std, and the correlations the rules read.

    Columns: n, std, abs_trend (|r| with ts_index), abs_acf1, abs_acf2
    (|r| of x_t with x_{t+1}, x_{t+2}), abs_smooth (|r| with the trailing
    5-value mean, full windows only), self_lag (the series equals itself
    shifted by 1, 2 or 3 values), index_like (equals ts_index, its 0-based
    position, or has one constant difference).
    """
    lg = long(cur, [*spec.SERIES, spec.TS], feats).where(is_finite("x")).withColumn("xc", centred("x", "feature", levels))
    w = Window.partitionBy(*spec.SERIES, "feature").orderBy(spec.TS)
    trail = w.rowsBetween(-(SMOOTH_WINDOW - 1), 0)
    lg = lg.withColumns(
        {
            "_pos": F.row_number().over(w) - 1,
            "_l1": F.lag("x", 1).over(w),
            "_l2": F.lag("x", 2).over(w),
            "_l3": F.lag("x", 3).over(w),
            "_c1": F.lag("xc", 1).over(w),
            "_c2": F.lag("xc", 2).over(w),
            "_ma": F.avg("xc").over(trail),
        }
    )
    lg = lg.withColumn("_ma", F.when(F.col("_pos") >= SMOOTH_WINDOW - 1, F.col("_ma")))

    def same(lagged: str):
        a, b = F.col("x"), F.col(lagged)
        return F.when(b.isNotNull(), close(a, b))

    def close(a, b):
        return F.abs(a - b) <= 1e-8 * F.abs(b) + 1e-8

    g = lg.groupBy(*spec.SERIES, "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("xc").alias("std"),
        F.abs(safe_corr("xc", F.col(spec.TS).cast("double"))).alias("abs_trend"),
        F.abs(safe_corr("xc", "_c1")).alias("abs_acf1"),
        F.abs(safe_corr("xc", "_c2")).alias("abs_acf2"),
        F.abs(safe_corr("xc", "_ma")).alias("abs_smooth"),
        F.bool_and(same("_l1")).alias("_s1"),
        F.bool_and(same("_l2")).alias("_s2"),
        F.bool_and(same("_l3")).alias("_s3"),
        F.bool_and(close(F.col("x"), F.col(spec.TS))).alias("_eq_ts"),
        F.bool_and(close(F.col("x"), F.col("_pos"))).alias("_eq_pos"),
        F.bool_and(close(F.col("x") - F.col("_l1"), F.col("_l1") - F.col("_l2"))).alias("_const_diff"),
    )
    return g.select(
        *spec.SERIES,
        "feature",
        "n",
        "std",
        "abs_trend",
        "abs_acf1",
        "abs_acf2",
        "abs_smooth",
        (F.coalesce("_s1", F.lit(False)) | F.coalesce("_s2", F.lit(False)) | F.coalesce("_s3", F.lit(False))).alias("self_lag"),
        (F.col("_eq_ts") | F.col("_eq_pos") | F.coalesce("_const_diff", F.lit(False))).alias("index_like"),
    )


def _median_over_series(stats: DataFrame, column: str, min_n: int) -> DataFrame:
    """(feature, median) of one statistic over series with n >= min_n and a defined value."""
    src = stats.where((F.col("n") >= min_n) & F.col(column).isNotNull()).select("feature", column)
    q = exact_quantiles(src, ["feature"], column, [0.5])
    return q.select("feature", F.col(column).alias("median"))


def _per_feature(cur: DataFrame, feats: list[str], medians: DataFrame) -> DataFrame:
    names = cur.sparkSession.createDataFrame([(f,) for f in feats], "feature string")
    return names.join(medians, "feature", "left")


def _share_of_series(stats: DataFrame, flag: str, min_n: int) -> DataFrame:
    return stats.where(F.col("n") >= min_n).groupBy("feature").agg(F.avg(F.col(flag).cast("double")).alias("share"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], dict[str, float]]:
    cur = current_train(spark, data_dir)
    feats = spec.double_features(cur)
    return cur, feats, typical_levels(spark, data_dir, feats)


def near_constant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude features whose median per-series sample std is under 1e-6 (series of 2+ values)."""
    cur, feats, lv = _inputs(spark, data_dir)
    med = _median_over_series(series_statistics(cur, feats, lv), "std", 2)
    t = _per_feature(cur, feats, med)
    return t.select("feature", F.col("median").alias("median_std"), F.coalesce(F.col("median") < NEAR_CONSTANT_STD, F.lit(False)).alias("excluded"))


def sparse_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude features present (non-NULL after NaN became NULL) on fewer than half of all rows."""
    cur, feats, lv = _inputs(spark, data_dir)
    lg = long(cur, [], feats)
    t = lg.groupBy("feature").agg((F.count("x") / F.count(F.lit(1))).alias("present_share"))
    return t.select("feature", "present_share", (F.col("present_share") < SPARSE_SHARE).alias("excluded"))


def target_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude features whose |Pearson r| with the target exceeds 0.90 over more than 100 complete pairs."""
    cur, feats, lv = _inputs(spark, data_dir)
    lg = long(cur, [spec.TARGET], feats).where(is_finite("x") & is_finite(spec.TARGET)).withColumn("xc", centred("x", "feature", lv))
    t = lg.groupBy("feature").agg(F.count(F.lit(1)).cast("long").alias("n"), F.abs(safe_corr(spec.TARGET, "xc")).alias("abs_corr"))
    t = _per_feature(cur, feats, t).na.fill(0, ["n"])
    excl = (F.col("n") > LEAKAGE_PAIRS) & F.coalesce(F.col("abs_corr") > LEAKAGE_MIN, F.lit(False))
    return t.select("feature", "n", "abs_corr", excl.alias("excluded"))


def monotonic_trend_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude features whose median |r| with time over series (more than 5 values) exceeds 0.95."""
    cur, feats, lv = _inputs(spark, data_dir)
    med = _median_over_series(series_statistics(cur, feats, lv), "abs_trend", 6)
    t = _per_feature(cur, feats, med)
    return t.select("feature", F.col("median").alias("median_abs"), F.coalesce(F.col("median") > TREND_MIN, F.lit(False)).alias("excluded"))


def white_noise_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude features whose median |lag-1 autocorrelation| over series (more than 2 values) is under 0.05."""
    cur, feats, lv = _inputs(spark, data_dir)
    med = _median_over_series(series_statistics(cur, feats, lv), "abs_acf1", 3)
    t = _per_feature(cur, feats, med)
    return t.select("feature", F.col("median").alias("median_abs"), F.coalesce(F.col("median") < WHITE_NOISE_MAX, F.lit(False)).alias("excluded"))


def smoothed_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude features whose median |r| with their own trailing 5-value mean (series of 8+ values) exceeds 0.98."""
    cur, feats, lv = _inputs(spark, data_dir)
    med = _median_over_series(series_statistics(cur, feats, lv), "abs_smooth", 8)
    t = _per_feature(cur, feats, med)
    return t.select("feature", F.col("median").alias("median_abs"), F.coalesce(F.col("median") > SMOOTHED_MIN, F.lit(False)).alias("excluded"))


def self_lag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude features where over half the series (6+ values) equal themselves shifted by 1, 2 or 3."""
    cur, feats, lv = _inputs(spark, data_dir)
    t = _per_feature(cur, feats, _share_of_series(series_statistics(cur, feats, lv), "self_lag", 6))
    return t.select("feature", "share", F.coalesce(F.col("share") > SHARE_OF_SERIES, F.lit(False)).alias("excluded"))


def indexing_artifact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude features where over half the series (4+ values) equal the step, their position, or step evenly."""
    cur, feats, lv = _inputs(spark, data_dir)
    t = _per_feature(cur, feats, _share_of_series(series_statistics(cur, feats, lv), "index_like", 4))
    return t.select("feature", "share", F.coalesce(F.col("share") > SHARE_OF_SERIES, F.lit(False)).alias("excluded"))


def autocorrelation_table(stats: DataFrame, cur: DataFrame, feats: list[str]) -> DataFrame:
    a1 = _median_over_series(stats, "abs_acf1", 4).withColumnRenamed("median", "a1")
    a2 = _median_over_series(stats, "abs_acf2", 4).withColumnRenamed("median", "a2")
    t = _per_feature(cur, feats, a1.join(a2, "feature", "full")).na.fill(0.0, ["a1", "a2"])
    verdict = (
        F.when((F.col("a1") > ACF_LAG1_MAX) & (F.col("a2") > ACF_LAG2_MAX), "too_high")
        .when((F.col("a1") > ACF_LAG1_MIN) & (F.col("a2") > ACF_LAG2_MIN), "pass")
        .otherwise("too_low")
    )
    return t.select("feature", "a1", "a2", verdict.alias("verdict"))


def autocorrelation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median |lag-1| and |lag-2| autocorrelation over series (more than 3 values), judged too high, too low or passing."""
    cur, feats, lv = _inputs(spark, data_dir)
    return autocorrelation_table(series_statistics(cur, feats, lv), cur, feats)


def greedy_prune(feats: list[str], corr: np.ndarray, threshold: float, priority: list[int] | None = None) -> dict[str, str | None]:
    """Walk features in order; a kept feature removes every later one with |r| above the threshold.

    With `priority`, a pair above the threshold instead drops the member of
    higher priority value, or the later one on a tie.  Returns feature ->
    the feature that removed it (None when kept).  NaN never removes.
    """
    removed: dict[str, str | None] = {f: None for f in feats}
    gone: set[int] = set()
    n = len(feats)
    for i in range(n):
        if i in gone:
            continue
        for j in range(i + 1, n):
            if j in gone:
                continue
            r = corr[i, j]
            if np.isnan(r) or abs(r) <= threshold:
                continue
            if priority is not None and priority[i] > priority[j]:
                gone.add(i)
                removed[feats[i]] = feats[j]
                break
            gone.add(j)
            removed[feats[j]] = feats[i]
    return removed


def corr_matrix(cur: DataFrame, feats: list[str]) -> np.ndarray:
    """Pairwise-complete Pearson matrix of finite values (NaN where undefined), from one distributed pass."""
    pc = pairwise_corr(cur.select(*[F.when(is_finite(f), F.col(f)).alias(f) for f in feats]), feats).collect()
    idx = {f: i for i, f in enumerate(feats)}
    m = np.full((len(feats), len(feats)), np.nan)
    for r in pc:
        if r["corr"] is not None:
            m[idx[r["feature_1"]], idx[r["feature_2"]]] = m[idx[r["feature_2"]], idx[r["feature_1"]]] = r["corr"]
    return m


def redundant_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """In column order, each surviving feature removes later ones whose |r| with it exceeds 0.95."""
    cur, feats, lv = _inputs(spark, data_dir)
    removed = greedy_prune(feats, corr_matrix(cur, feats), REDUNDANT_MIN)
    rows = [(f, removed[f] is None, removed[f]) for f in feats]
    return spark.createDataFrame(rows, "feature string, kept boolean, removed_by string")


RULES = [
    "near_constant",
    "white_noise",
    "monotonic_trend",
    "sparse",
    "smoothed_copy",
    "self_lag",
    "redundant",
    "indexing_artifact",
    "target_leakage",
]


def feature_screening_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen features by nine exclusion rules, list every reason, judge survivors' autocorrelation, save a manifest.

    Returns the manifest as written: one row per feature with its sorted
    reasons, whether it survives, and for survivors the autocorrelation
    verdict (features judged too high or too low are dropped as well).
    """
    cur, feats, lv = _inputs(spark, data_dir)
    cur = cur.select(*spec.SERIES, spec.TS, spec.TARGET, *feats)
    stats = series_statistics(cur, feats, lv).checkpoint()
    names = spark.createDataFrame([(f,) for f in feats], "feature string")

    def flagged(rule: str, cond_df: DataFrame) -> DataFrame:
        return cond_df.where("excluded").select("feature", F.lit(rule).alias("reason"))

    med = {
        c: _median_over_series(stats, c, k)
        for c, k in (("std", 2), ("abs_acf1", 3), ("abs_trend", 6), ("abs_smooth", 8))
    }
    share = {c: _share_of_series(stats, c, k) for c, k in (("self_lag", 6), ("index_like", 4))}
    lg = long(cur, [spec.TARGET], feats)
    present = lg.groupBy("feature").agg((F.count("x") / F.count(F.lit(1))).alias("share"))
    pairs = lg.where(is_finite("x") & is_finite(spec.TARGET)).withColumn("xc", centred("x", "feature", lv)).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.abs(safe_corr(spec.TARGET, "xc")).alias("r")
    )
    removed = greedy_prune(feats, corr_matrix(cur, feats), REDUNDANT_MIN)
    redundant = spark.createDataFrame([(f,) for f, by in removed.items() if by is not None], "feature string")
    parts = [
        flagged("near_constant", med["std"].select("feature", (F.col("median") < NEAR_CONSTANT_STD).alias("excluded"))),
        flagged("white_noise", med["abs_acf1"].select("feature", (F.col("median") < WHITE_NOISE_MAX).alias("excluded"))),
        flagged("monotonic_trend", med["abs_trend"].select("feature", (F.col("median") > TREND_MIN).alias("excluded"))),
        flagged("sparse", present.select("feature", (F.col("share") < SPARSE_SHARE).alias("excluded"))),
        flagged("smoothed_copy", med["abs_smooth"].select("feature", (F.col("median") > SMOOTHED_MIN).alias("excluded"))),
        flagged("self_lag", share["self_lag"].select("feature", (F.col("share") > SHARE_OF_SERIES).alias("excluded"))),
        redundant.select("feature", F.lit("redundant").alias("reason")),
        flagged("indexing_artifact", share["index_like"].select("feature", (F.col("share") > SHARE_OF_SERIES).alias("excluded"))),
        flagged("target_leakage", pairs.select("feature", ((F.col("n") > LEAKAGE_PAIRS) & (F.col("r") > LEAKAGE_MIN)).alias("excluded"))),
    ]
    reasons = parts[0]
    for p in parts[1:]:
        reasons = reasons.unionByName(p)
    reasons = reasons.groupBy("feature").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    acf = autocorrelation_table(stats, cur, feats)
    manifest = (
        names.join(reasons, "feature", "left")
        .join(acf, "feature", "left")
        .select(
            "feature",
            F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"),
            F.col("reasons").isNull().alias("passes_rules"),
            "a1",
            "a2",
            F.when(F.col("reasons").isNull(), F.col("verdict")).alias("verdict"),
        )
        .withColumn("kept", F.col("passes_rules") & (F.col("verdict") == "pass"))
    )
    path = job_dir(spark, "feature_screening", out_dir)
    manifest.coalesce(1).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def screened_panel_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen features and series, and write the reduced panel: keys, step and one column per surviving feature.

    The columns follow from the manifest that the screening job saves, which
    also lists the reasons for every removed feature.  Series with too few rows
    are left out and listed beside the panel.  Returns the panel as rows (id,
    feature, value), values as delivered.
    """
    manifest = feature_screening_job(spark, data_dir, out_dir)
    survivors = {r.feature for r in manifest.where("kept").collect()}
    cur = current_train(spark, data_dir)
    kept = [f for f in spec.double_features(cur) if f in survivors]
    path = job_dir(spark, "screened_panel", out_dir)
    manifest.where("not kept").select("feature", "reasons", "verdict").write.json(f"{path}/removed_features")
    short = short_series_flags(spark, data_dir).where("status = 'drop'").withColumn("reason", F.lit("too few rows"))
    short.write.parquet(f"{path}/removed_series")
    short = spark.read.parquet(f"{path}/removed_series")
    cur.join(short, spec.SERIES, "left_anti").select(spec.ID, *spec.SERIES, spec.TS, *kept).write.parquet(f"{path}/panel")
    if not kept:
        return spark.createDataFrame([], "id string, feature string, value double")
    return long(spark.read.parquet(f"{path}/panel"), [spec.ID], kept, value="value")


# ---------------------------------------------------------------- reference SQL

_FEATS = ", ".join(
    "feature_b feature_c feature_d feature_e feature_f feature_g feature_s feature_t feature_u feature_v "
    "feature_w feature_x feature_y feature_z feature_al feature_am feature_an feature_ao feature_by feature_bz "
    "feature_ca feature_cb feature_cd feature_cg".split()
)
_SERIES_SQL = f"""
l AS (UNPIVOT (SELECT code, sub_code, sub_category, horizon, ts_index, {_FEATS} FROM cur) ON {_FEATS} INTO NAME feature VALUE x),
f0 AS (SELECT * FROM l WHERE isfinite(x)),
f AS (SELECT * REPLACE (x - min(x) OVER (PARTITION BY feature) AS x) FROM f0),
lagged AS (SELECT *, lag(x, 1) OVER w AS l1, lag(x, 2) OVER w AS l2 FROM f
           WINDOW w AS (PARTITION BY code, sub_code, sub_category, horizon, feature ORDER BY ts_index)),
s AS (SELECT feature, count(*) AS n, stddev_samp(x) AS sd,
             CASE WHEN regr_count(x, ts_index) >= 2 AND regr_sxx(x, ts_index) > 0 AND regr_syy(x, ts_index) > 0
                  THEN abs(regr_sxy(x, ts_index) / sqrt(regr_sxx(x, ts_index) * regr_syy(x, ts_index))) END AS tr,
             CASE WHEN regr_count(x, l1) >= 2 AND regr_sxx(x, l1) > 0 AND regr_syy(x, l1) > 0
                  THEN abs(regr_sxy(x, l1) / sqrt(regr_sxx(x, l1) * regr_syy(x, l1))) END AS a1,
             CASE WHEN regr_count(x, l2) >= 2 AND regr_sxx(x, l2) > 0 AND regr_syy(x, l2) > 0
                  THEN abs(regr_sxy(x, l2) / sqrt(regr_sxx(x, l2) * regr_syy(x, l2))) END AS a2
      FROM lagged GROUP BY code, sub_code, sub_category, horizon, feature),
names AS (SELECT DISTINCT feature FROM l)"""

NEAR_CONSTANT_CHECK_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {_SERIES_SQL},
m AS (SELECT feature, median(sd) AS median_std FROM s WHERE n >= 2 GROUP BY feature)
SELECT feature, median_std, coalesce(median_std < 1e-6, false) AS excluded FROM names LEFT JOIN m USING (feature)
"""

MONOTONIC_TREND_CHECK_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {_SERIES_SQL},
m AS (SELECT feature, median(tr) AS median_abs FROM s WHERE n > 5 AND tr IS NOT NULL GROUP BY feature)
SELECT feature, median_abs, coalesce(median_abs > 0.95, false) AS excluded FROM names LEFT JOIN m USING (feature)
"""

WHITE_NOISE_CHECK_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {_SERIES_SQL},
m AS (SELECT feature, median(a1) AS median_abs FROM s WHERE n > 2 AND a1 IS NOT NULL GROUP BY feature)
SELECT feature, median_abs, coalesce(median_abs < 0.05, false) AS excluded FROM names LEFT JOIN m USING (feature)
"""

AUTOCORRELATION_CHECK_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {_SERIES_SQL},
m1 AS (SELECT feature, median(a1) AS a1 FROM s WHERE n > 3 AND a1 IS NOT NULL GROUP BY feature),
m2 AS (SELECT feature, median(a2) AS a2 FROM s WHERE n > 3 AND a2 IS NOT NULL GROUP BY feature),
t AS (SELECT feature, coalesce(a1, 0) AS a1, coalesce(a2, 0) AS a2 FROM names LEFT JOIN m1 USING (feature) LEFT JOIN m2 USING (feature))
SELECT feature, a1, a2, CASE WHEN a1 > 0.95 AND a2 > 0.90 THEN 'too_high' WHEN a1 > 0.05 AND a2 > 0.02 THEN 'pass' ELSE 'too_low' END AS verdict FROM t
"""

SPARSE_FEATURE_CHECK_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
l AS (SELECT * FROM (SELECT {_FEATS} FROM cur) UNPIVOT INCLUDE NULLS (x FOR feature IN ({_FEATS})))
SELECT feature, count(x) / count(*) AS present_share, count(x) / count(*) < 0.5 AS excluded FROM l GROUP BY feature
"""

TARGET_LEAKAGE_CHECK_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
l AS (UNPIVOT (SELECT y_target, {_FEATS} FROM cur) ON {_FEATS} INTO NAME feature VALUE x),
names AS (SELECT DISTINCT feature FROM l),
p AS (SELECT feature, x - min(x) OVER (PARTITION BY feature) AS x, y_target AS y FROM l
      WHERE isfinite(x) AND y_target IS NOT NULL AND isfinite(y_target)),
c AS (SELECT feature, count(*) AS n, CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                                          THEN abs(regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x))) END AS abs_corr
      FROM p GROUP BY feature)
SELECT feature, coalesce(n, 0)::BIGINT AS n, abs_corr, coalesce(n, 0) > 100 AND coalesce(abs_corr > 0.90, false) AS excluded
FROM names LEFT JOIN c USING (feature)
"""
