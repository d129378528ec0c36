"""Feature reports and feature bundles over the panel.

Per-feature outputs are returned long: one row per id and feature.  The
bundles return wide tables ready for model fitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.functions.stats import nan_to_null
from panelspark.operators.features import (
    add_discovered_features,
    cross_section_ranks,
    cycle_feature,
    decay_weight_columns,
    ewm_frame,
    fill_forward_back_columns,
    group_zscores,
    lag_diff_columns,
    ordered_lags,
    pair_features,
    rolling_columns,
    series_window,
    spread_ratio_features,
)
from panelspark.operators.ranking import pct_rank_in_groups
from panelspark.operators.reshape import explode_structs
from panelspark.sources.panel import CURRENT_TRAIN_SQL, current_train, int_panel, test_panel

FEATURES = spec.CONTEXT_FEATURES


def lag_diff_features(spark: SparkSession, data_dir: str, features: list[str] = FEATURES) -> DataFrame:
    """Per series: values 1, 3 and 10 rows back and the first difference (one row per id and feature)."""
    cur = current_train(spark, data_dir)
    wide = cur.select(spec.ID, *spec.SERIES, spec.TS, *features).withColumns(lag_diff_columns(features))
    per = {f: {"lag1": F.col(f"{f}_lag1"), "lag3": F.col(f"{f}_lag3"), "lag10": F.col(f"{f}_lag10"), "diff1": F.col(f"{f}_diff1")} for f in features}
    return explode_structs(wide, [spec.ID], per)


def rolling_features(spark: SparkSession, data_dir: str, features: list[str] = FEATURES) -> DataFrame:
    """Per series: trailing 5- and 10-row means and sample stds, current row included, gaps skipped."""
    cur = current_train(spark, data_dir)
    wide = cur.select(spec.ID, *spec.SERIES, spec.TS, *features).withColumns(rolling_columns(features))
    per = {
        f: {
            "roll5": F.col(f"{f}_roll5"),
            "roll10": F.col(f"{f}_roll10"),
            "rollstd5": F.col(f"{f}_rollstd5"),
            "rollstd10": F.col(f"{f}_rollstd10"),
        }
        for f in features
    }
    return explode_structs(wide, [spec.ID], per)


def ewm_feature(spark: SparkSession, data_dir: str, features: list[str] = FEATURES) -> DataFrame:
    """Per series: exponentially weighted mean with span 5 (non-adjusted recurrence, carried through gaps)."""
    cur = current_train(spark, data_dir)
    ewm = ewm_frame(cur, features)
    ids = cur.select(spec.ID, *spec.SERIES, spec.TS)
    wide = ids.join(ewm, [*spec.SERIES, spec.TS])
    per = {f: {"ewm5": nan_to_null(f"{f}_ewm5")} for f in features}
    return explode_structs(wide, [spec.ID], per)


def cross_section_rank(spark: SparkSession, data_dir: str, features: list[str] = FEATURES, rank_by: list[str] | None = None) -> DataFrame:
    """Percent rank of each feature within its cross-section (default: one step and horizon)."""
    cur = current_train(spark, data_dir)
    rank_by = list(rank_by or [spec.HORIZON, spec.TS])
    wide = cross_section_ranks(cur.select(spec.ID, *rank_by, *features), features, rank_by)
    return explode_structs(wide, [spec.ID], {f: {"rk": F.col(f"{f}_rk")} for f in features})


def group_zscore(spark: SparkSession, data_dir: str, features: tuple[str, ...] = ("feature_al", "feature_am")) -> DataFrame:
    """z-score of features within each (ts_index, sub_category) group, all horizons together."""
    cur = current_train(spark, data_dir)
    wide = group_zscores(cur.select(spec.ID, spec.TS, spec.SUB_CATEGORY, *features), list(features))
    return explode_structs(wide, [spec.ID], {f: {"z": F.col(f"z_score_{f}_{spec.SUB_CATEGORY}")} for f in features})


def code_scope_lags(spark: SparkSession, data_dir: str, lags=(1, 3, 5)) -> DataFrame:
    """Lags of feature_al and spread_al_am within each code alone, ordered by (ts_index, id).

    A code holds a large share of all rows, so the lag is not a window over a
    code: rows get their position within the code (counts per step plus a row
    number within one step) and lag k is an equi-join on position - k.
    """
    cur = current_train(spark, data_dir)
    base = cur.select(spec.ID, spec.CODE, spec.TS, F.col("feature_al"), (F.col("feature_al") - F.col("feature_am")).alias("spread_al_am"))
    vals = ["feature_al", "spread_al_am"]
    lagged = ordered_lags(base, vals, [spec.CODE], [spec.TS, spec.ID], lags)
    per = {v: {f"lag_{k}": F.col(f"lag_{k}_{v}") for k in lags} for v in vals}
    return explode_structs(lagged, [spec.ID], per)


def fill_forward_back(spark: SparkSession, data_dir: str, features: list[str] = FEATURES) -> DataFrame:
    """Per series: the value, else the last earlier value, else the first later value, else 0."""
    cur = current_train(spark, data_dir)
    wide = cur.select(spec.ID, *spec.SERIES, spec.TS, *features).withColumns(fill_forward_back_columns(features))
    return explode_structs(wide, [spec.ID], {f: {"filled": F.col(f"{f}_filled")} for f in features})


def pair_spread_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences, ratios and imbalance of the fixed feature pairs for train and test ids."""
    cols = ["d_al_am", "d_cg_by", "r_al_am", "ratio_al_am", "imbalance_cg_by"]
    tr = pair_features(current_train(spark, data_dir)).select(F.lit("train").alias("split"), spec.ID, *cols)
    te = pair_features(test_panel(spark, data_dir)).select(F.lit("test").alias("split"), spec.ID, *cols)
    return tr.unionByName(te)


def cycle_and_decay_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle feature, time-decay weight anchored at each horizon's last step, and the effective weight."""
    cur = current_train(spark, data_dir).select(spec.ID, spec.HORIZON, spec.TS, spec.WEIGHT)
    d = decay_weight_columns(cur)
    return d.select(spec.ID, cycle_feature().alias("t_cycle"), "decay", (F.col(spec.WEIGHT) * F.col("decay")).alias("effective_weight"))


def int_key_series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, rolling mean and cross-section rank on the integer-keyed panel."""
    ip = int_panel(spark, data_dir)
    w = series_window(["code"])
    out = ip.select(
        "ts_index", "code", "horizon", "feature_al",
        F.lag("feature_al", 1).over(w).alias("lag1"),
        F.avg("feature_al").over(w.rowsBetween(-4, 0)).alias("roll5"),
    )
    out = pct_rank_in_groups(out, ["horizon", "ts_index"], "feature_al", "rk")
    return out.select("ts_index", "code", "lag1", "roll5", "rk")


def discovered_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 43 fixed symbolic combinations to every train and test row (id, split and the 43 columns)."""
    tr = current_train(spark, data_dir).withColumn("split", F.lit("train"))
    te = test_panel(spark, data_dir).withColumn("split", F.lit("test"))
    cols = [c for c in te.columns]
    both = tr.select(*cols).unionByName(te.select(*cols))
    out = add_discovered_features(both)
    new = [c for c in out.columns if c not in cols]
    return out.select("split", spec.ID, *new)


# ---------------------------------------------------------------- bundles


ADVANCED_FEATURES = ["feature_al", "feature_am", "feature_cg", "feature_by", "feature_s"]
RANKED_FEATURES = ["feature_al", "feature_am", "feature_cg", "feature_by", "d_al_am"]


def context_features(df: DataFrame, encodings: DataFrame | None = None, enhanced: bool = False, rank_by: list[str] | None = None) -> DataFrame:
    """The advanced (56 columns) or enhanced (109 columns) feature bundle.

    Target encodings (joined from `encodings`, keyed by sub_category and
    sub_code), pair features, the cycle, per-series lags, differences,
    rolling means and stds and EWM, and cross-section ranks.  Rows travel
    twice, before they have grown wide: to their cross-section and to their
    series.
    """
    feats = ADVANCED_FEATURES + (["feature_bz"] if enhanced else [])
    ranked = RANKED_FEATURES + (["feature_bz"] if enhanced else [])
    out = df
    if encodings is not None:
        out = apply_target_encodings(out, encodings)
    # The last two pair features belong to the sequential bundle.
    out = pair_features(out).drop("ratio_al_am", "imbalance_cg_by").withColumn("t_cycle", cycle_feature())
    out = cross_section_ranks(out, ranked, rank_by)
    ranks = [f"{f}_rk" for f in ranked]
    out = out.withColumns({**lag_diff_columns(feats), **rolling_columns(feats)})
    rest = [c for c in out.columns if c not in (*spec.SERIES, spec.TS, *ranks)]
    out = ewm_frame(out, feats, kept=[*rest, *ranks])
    out = out.select(*spec.SERIES, spec.TS, *rest, *[f"{f}_ewm5" for f in feats], *ranks)
    if enhanced:
        out = add_discovered_features(out)
    return out


def target_encoding_tables(cur: DataFrame, threshold: int) -> DataFrame:
    """Unweighted mean target per sub_category and per sub_code over steps up to `threshold`, plus the overall mean.

    Returned long: (column, value, mean), with column '_all' for the overall mean.
    """
    fit = cur.where((F.col(spec.TS) <= threshold) & F.col(spec.TARGET).isNotNull())
    sc = fit.groupBy(F.col(spec.SUB_CATEGORY).alias("value")).agg(F.avg(spec.TARGET).alias("mean")).withColumn("column", F.lit(spec.SUB_CATEGORY))
    sd = fit.groupBy(F.col(spec.SUB_CODE).alias("value")).agg(F.avg(spec.TARGET).alias("mean")).withColumn("column", F.lit(spec.SUB_CODE))
    al = fit.agg(F.avg(spec.TARGET).alias("mean")).select(F.lit("_all").alias("column"), F.lit("").alias("value"), "mean")
    return sc.unionByName(sd).unionByName(al)


def apply_target_encodings(df: DataFrame, enc: DataFrame) -> DataFrame:
    """Add sub_category_enc and sub_code_enc; values unseen below the threshold get the overall mean."""
    overall_row = enc.where(F.col("column") == "_all").select("mean").first()
    overall = F.lit(overall_row["mean"] if overall_row else None).cast("double")
    sc = enc.where(F.col("column") == spec.SUB_CATEGORY).select(F.col("value").alias(spec.SUB_CATEGORY), F.col("mean").alias("_sc"))
    sd = enc.where(F.col("column") == spec.SUB_CODE).select(F.col("value").alias(spec.SUB_CODE), F.col("mean").alias("_sd"))
    # the per-value tables are bounded by the key cardinality; AQE picks the join strategy
    out = df.join(sc, spec.SUB_CATEGORY, "left").join(sd, spec.SUB_CODE, "left")
    return out.withColumns(
        {"sub_category_enc": F.coalesce(F.col("_sc"), overall), "sub_code_enc": F.coalesce(F.col("_sd"), overall)}
    ).drop("_sc", "_sd")


def _bundle(spark: SparkSession, data_dir: str, enhanced: bool) -> DataFrame:
    from panelspark.sources.panel import holdout_threshold

    cur = current_train(spark, data_dir)
    tst = test_panel(spark, data_dir)
    enc = target_encoding_tables(cur, holdout_threshold(cur))
    tr = context_features(cur, enc, enhanced).withColumn("split", F.lit("train"))
    te = context_features(tst, enc, enhanced).withColumn("split", F.lit("test"))
    added = [c for c in tr.columns if c not in cur.columns and c != "split"]
    return tr.select("split", spec.ID, *added).unionByName(te.select("split", spec.ID, *added))


def advanced_feature_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advanced bundle for train and test rows; test history restarts at the test span."""
    return _bundle(spark, data_dir, enhanced=False)


def enhanced_feature_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enhanced bundle: the advanced set with feature_bz plus the 43 symbolic combinations."""
    return _bundle(spark, data_dir, enhanced=True)


# ---------------------------------------------------------------- reference SQL

LAG_DIFF_FEATURES_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
l AS (SELECT * FROM (SELECT id, code, sub_code, sub_category, horizon, ts_index, feature_al, feature_am, feature_cg, feature_by, feature_s FROM cur)
      UNPIVOT INCLUDE NULLS (x FOR feature IN (feature_al, feature_am, feature_cg, feature_by, feature_s)))
SELECT id, feature,
  lag(x, 1) OVER w AS lag1, lag(x, 3) OVER w AS lag3, lag(x, 10) OVER w AS lag10, x - lag(x, 1) OVER w AS diff1
FROM l WINDOW w AS (PARTITION BY code, sub_code, sub_category, horizon, feature ORDER BY ts_index)
"""

ROLLING_FEATURES_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
l AS (SELECT * FROM (SELECT id, code, sub_code, sub_category, horizon, ts_index, feature_al, feature_am, feature_cg, feature_by, feature_s FROM cur)
      UNPIVOT INCLUDE NULLS (x FOR feature IN (feature_al, feature_am, feature_cg, feature_by, feature_s)))
SELECT id, feature,
  avg(x) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS roll5,
  avg(x) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS roll10,
  stddev_samp(x) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rollstd5,
  stddev_samp(x) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rollstd10
FROM l WINDOW w AS (PARTITION BY code, sub_code, sub_category, horizon, feature ORDER BY ts_index)
"""

CODE_SCOPE_LAGS_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
l AS (SELECT id, code, ts_index, 'feature_al' AS feature, feature_al AS x FROM cur
      UNION ALL SELECT id, code, ts_index, 'spread_al_am', feature_al - feature_am FROM cur)
SELECT id, feature, lag(x, 1) OVER w AS lag_1, lag(x, 3) OVER w AS lag_3, lag(x, 5) OVER w AS lag_5
FROM l WINDOW w AS (PARTITION BY code, feature ORDER BY ts_index, id)
"""

GROUP_ZSCORE_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
l AS (SELECT id, ts_index, sub_category, 'feature_al' AS feature, feature_al AS x FROM cur
      UNION ALL SELECT id, ts_index, sub_category, 'feature_am', feature_am FROM cur)
SELECT id, feature, (x - avg(x) OVER w) / (stddev_samp(x) OVER w + 1e-8) AS z
FROM l WINDOW w AS (PARTITION BY ts_index, sub_category, feature)
"""

CROSS_SECTION_RANK_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
l AS (SELECT * FROM (SELECT id, horizon, ts_index, feature_al, feature_am, feature_cg, feature_by, feature_s FROM cur)
      UNPIVOT INCLUDE NULLS (x FOR feature IN (feature_al, feature_am, feature_cg, feature_by, feature_s)))
SELECT id, feature,
  CASE WHEN x IS NOT NULL THEN (rank() OVER w + count(x) OVER w) / 2.0 / count(x) OVER (PARTITION BY horizon, ts_index, feature) END AS rk
FROM l WINDOW w AS (PARTITION BY horizon, ts_index, feature ORDER BY x NULLS LAST)
"""

FILL_FORWARD_BACK_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
l AS (SELECT * FROM (SELECT id, code, sub_code, sub_category, horizon, ts_index, feature_al, feature_am, feature_cg, feature_by, feature_s FROM cur)
      UNPIVOT INCLUDE NULLS (x FOR feature IN (feature_al, feature_am, feature_cg, feature_by, feature_s)))
SELECT id, feature,
  coalesce(x, last_value(x IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              first_value(x IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS filled
FROM l WINDOW w AS (PARTITION BY code, sub_code, sub_category, horizon, feature ORDER BY ts_index)
"""

INT_KEY_SERIES_LAGS_SQL = """
WITH p AS (SELECT DISTINCT ON (code, ts_index) * FROM int_panel)
SELECT ts_index, code, lag(feature_al, 1) OVER w AS lag1,
       avg(feature_al) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS roll5,
       (rank() OVER r + count(feature_al) OVER r) / 2.0 / count(feature_al) OVER (PARTITION BY horizon, ts_index) AS rk
FROM p WINDOW w AS (PARTITION BY code ORDER BY ts_index), r AS (PARTITION BY horizon, ts_index ORDER BY feature_al)
"""
