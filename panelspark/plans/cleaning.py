"""Cleaning and encoding jobs: fit state on train, save it, apply it to train and test."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import spec
from panelspark.operators import prep
from panelspark.operators.reshape import long
from panelspark.plans.features import apply_target_encodings, target_encoding_tables
from panelspark.session import checkpoint_dir, job_dir, stored
from panelspark.sources.panel import CURRENT_TRAIN_SQL, TEST_SQL, current_train, holdout_threshold, test_panel


def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return current_train(spark, data_dir), test_panel(spark, data_dir)


def category_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """0-based positions of code, sub_code, sub_category, horizon and feature_a in the sorted train values; -1 when unseen.

    The vocabularies are saved with the state, so test rows are encoded with
    the train vocabulary, never a refitted one.
    """
    cur, tst = _both(spark, data_dir)
    cols = prep.CATEGORY_COLUMNS
    vocab = prep.FittedState({"vocabulary": prep.fit_vocabulary(cur, cols)}).save(job_dir(spark, "category_codes", out_dir)).tables["vocabulary"]
    tr = prep.encode_long(cur, vocab, cols).select(F.lit("train").alias("split"), spec.ID, "column", F.coalesce("pos", F.lit(-1)).cast("int").alias("encoded"))
    te = prep.encode_long(tst, vocab, cols).select(F.lit("test").alias("split"), spec.ID, "column", F.coalesce("pos", F.lit(-1)).cast("int").alias("encoded"))
    return tr.unionByName(te)


def string_order_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-model labels: positions in text order of the train values; unseen or NULL get n, cardinality n + 1."""
    cur, tst = _both(spark, data_dir)
    cols = [spec.CODE, spec.SUB_CODE, spec.SUB_CATEGORY, spec.HORIZON]
    vocab = prep.fit_vocabulary(cur, cols, string_order=True)
    sizes = vocab.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("_n"))

    def enc(df, split):
        e = prep.encode_long(df, vocab, cols).join(sizes, "column", "left")
        n = F.coalesce(F.col("_n"), F.lit(0))
        return e.select(F.lit(split).alias("split"), spec.ID, "column", F.coalesce(F.col("pos"), n).cast("int").alias("label"), (n + 1).cast("int").alias("cardinality"))

    return enc(cur, "train").unionByName(enc(tst, "test"))


def fit_group_medians(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median per (code, sub_category) and overall of each DOUBLE feature with gaps in train; saved for later transforms."""
    cur = stored(current_train(spark, data_dir), "current_train")
    feats = prep.columns_with_gaps(cur, spec.double_features(cur))
    med = prep.fit_group_medians(cur, feats)
    return prep.FittedState({"group_medians": med}).save(job_dir(spark, "group_medians", out_dir)).tables["group_medians"]


def group_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of train and test features from the train (code, sub_category) median, the overall median, then 0."""
    cur, tst = _both(spark, data_dir)
    cur = stored(cur, "current_train")
    feats = prep.columns_with_gaps(cur, spec.double_features(cur))
    med = stored(prep.fit_group_medians(cur, feats), "group_medians")
    tr = prep.impute_long(cur, med, feats).select(F.lit("train").alias("split"), spec.ID, "feature", "value")
    te = prep.impute_long(tst, med, [f for f in feats if f in tst.columns]).select(F.lit("test").alias("split"), spec.ID, "feature", "value")
    return tr.unionByName(te)


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before filling: is_missing per id and DOUBLE feature that has gaps in train (infinity is not missing)."""
    cur = current_train(spark, data_dir)
    feats = prep.columns_with_gaps(cur, spec.double_features(cur))
    lg = long(cur, [spec.ID], feats)
    return lg.select(spec.ID, "feature", F.col("x").isNull().cast("int").alias("is_missing"))


def fit_target_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the target clip bounds and per-horizon mean and sample std of the clipped target."""
    cur = current_train(spark, data_dir)
    state = prep.fit_target_state(cur)
    return prep.FittedState({"target_state": state}).save(job_dir(spark, "target_state", out_dir)).tables["target_state"]


def clip_scale_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the train target to the fitted bounds and standardise it per horizon."""
    cur = current_train(spark, data_dir).where(F.col(spec.TARGET).isNotNull())
    state = prep.fit_target_state(cur).cache()
    return prep.apply_target_state(cur, state).select(spec.ID, spec.HORIZON, "y_target_clipped", "y_target_hnorm")


def positive_weight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose weight is strictly positive (zero, negative and missing weights go)."""
    cur = current_train(spark, data_dir)
    return cur.where(F.col(spec.WEIGHT) > 0).select(spec.ID, spec.WEIGHT)


def dense_features(df: DataFrame) -> list[str]:
    return spec.double_features(df) + (["feature_ch"] if "feature_ch" in df.columns else [])


def zscore_normalizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the dense-model inputs with the mean and std of positive-weight train rows, after zero-filling."""
    cur, tst = _both(spark, data_dir)
    fit = cur.where(F.col(spec.WEIGHT) > 0)
    feats = dense_features(cur)
    stats = prep.fit_zscore(fit, feats).cache()
    tr = prep.zscore_long(fit, stats, feats).select(F.lit("train").alias("split"), spec.ID, "feature", "value")
    te = prep.zscore_long(tst, stats, feats).select(F.lit("test").alias("split"), spec.ID, "feature", "value")
    return tr.unionByName(te)


def target_encoding_stats(spark: SparkSession, data_dir: str, threshold: int | None = None) -> DataFrame:
    """Mean target per sub_category and per sub_code over steps up to the threshold; the overall mean when unseen."""
    cur, tst = _both(spark, data_dir)
    thr = holdout_threshold(cur) if threshold is None else threshold
    enc = target_encoding_tables(cur, thr).cache()
    tr = apply_target_encodings(cur, enc).select(F.lit("train").alias("split"), spec.ID, "sub_category_enc", "sub_code_enc")
    te = apply_target_encodings(tst, enc).select(F.lit("test").alias("split"), spec.ID, "sub_category_enc", "sub_code_enc")
    return tr.unionByName(te)


def expanding_target_encoding(spark: SparkSession, data_dir: str, lam: float = 50.0) -> DataFrame:
    """Smoothed sub_category target mean from strictly earlier steps; test rows use the frozen final state."""
    cur, tst = _both(spark, data_dir)
    enc, final = prep.expanding_encoding_tables(cur, spec.SUB_CATEGORY, lam)
    tr = cur.select(spec.ID, spec.SUB_CATEGORY, spec.TS).join(enc, [spec.SUB_CATEGORY, spec.TS], "left")
    tr = tr.select(F.lit("train").alias("split"), spec.ID, "encoded")
    fm = final.select("_final_mean").first()
    g = fm["_final_mean"] if fm else None
    te = tst.select(spec.ID, spec.SUB_CATEGORY).join(final.select(spec.SUB_CATEGORY, "encoded"), spec.SUB_CATEGORY, "left")
    te = te.select(F.lit("test").alias("split"), spec.ID, F.coalesce(F.col("encoded"), F.lit(g).cast("double")).alias("encoded"))
    return tr.unionByName(te)


def train_test_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks that train and test fit together: target only in train, same key columns, disjoint ids, test after train."""
    cur, tst = _both(spark, data_dir)
    keys = spec.KEY_COLUMNS
    same_keys = all(k in cur.columns and k in tst.columns and cur.schema[k].dataType == tst.schema[k].dataType for k in keys)
    overlap = cur.select(spec.ID).join(tst.select(spec.ID), spec.ID, "left_semi").count()
    last_train = cur.agg(F.max(spec.TS)).first()[0]
    early = tst.where(F.col(spec.TS) <= last_train).count() if last_train is not None else 0
    target_in_train = spec.TARGET in cur.columns
    no_target_in_test = spec.TARGET not in tst.columns and spec.WEIGHT not in tst.columns
    rows = [
        ("target_in_train", target_in_train, 0 if target_in_train else 1),
        ("no_target_in_test", no_target_in_test, 0 if no_target_in_test else 1),
        ("same_key_columns", same_keys, 0 if same_keys else 1),
        ("disjoint_ids", overlap == 0, int(overlap)),
        ("test_after_train", early == 0, int(early)),
    ]
    return spark.createDataFrame(rows, "check string, passed boolean, n_violations bigint")


class ContractViolation(RuntimeError):
    pass


def require_train_test_contract(spark: SparkSession, data_dir: str) -> None:
    """Stop a downstream job when any train/test check fails."""
    bad = [r["check"] for r in train_test_contract(spark, data_dir).collect() if not r["passed"]]
    if bad:
        raise ContractViolation(f"train/test checks failed: {', '.join(bad)}")


# ---------------------------------------------------------------- full cleaning


def _drop_and_flag(df: DataFrame) -> DataFrame:
    out = df.drop(*[c for c in prep.FEATURES_TO_DROP if c in df.columns])
    flags = {f"{f}_is_missing": F.col(f).isNull().cast("byte") for f in prep.HIGH_MISSING_FEATURES if f in out.columns}
    return out.withColumns(flags) if flags else out


def fit_cleaning_state(cur: DataFrame) -> prep.FittedState:
    """Fit medians, vocabularies and target state on current train rows (before zero weights go)."""
    kept = [f for f in spec.double_features(cur) if f not in prep.FEATURES_TO_DROP]
    gaps = prep.columns_with_gaps(cur, kept)
    return prep.FittedState(
        {
            "group_medians": prep.fit_group_medians(cur, gaps),
            "vocabulary": prep.fit_vocabulary(cur, prep.CATEGORY_COLUMNS),
            "target_state": prep.fit_target_state(cur),
        },
        {"features_to_drop": prep.FEATURES_TO_DROP, "high_missing_features": prep.HIGH_MISSING_FEATURES, "impute_features": gaps},
    )


def apply_cleaning(df: DataFrame, state: prep.FittedState, train: bool) -> DataFrame:
    """Drop, flag, fill from medians, encode categories; on train also clip and scale the target and drop non-positive weights."""
    out = _drop_and_flag(df)
    out = prep.impute_wide(out, state.tables["group_medians"], state.params.get("impute_features", []))
    vocab = state.tables["vocabulary"]
    for c in prep.CATEGORY_COLUMNS:
        v = vocab.where(F.col("column") == c).select(F.col("value").alias("_v"), F.col("pos").alias(f"{c}_encoded"))
        out = out.withColumn("_v", F.col(c).cast("string")).join(v, "_v", "left").drop("_v")
        out = out.withColumn(f"{c}_encoded", F.coalesce(F.col(f"{c}_encoded"), F.lit(-1)).cast("int"))
    if train:
        out = prep.apply_target_state(out, state.tables["target_state"]).where(F.col(spec.WEIGHT) > 0)
    return out


STATE_TABLES = ["group_medians", "vocabulary", "target_state"]


def last_train_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str | None:
    """Folder of the latest finished train cleaning of `data_dir`, or None."""
    base = (out_dir or f"{checkpoint_dir(spark)}/panelspark").rstrip("/")
    try:
        runs = spark.read.schema("data_dir string, finished timestamp, folder string").json(f"{base}/preprocess/*/finished")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = runs.where(F.col("data_dir") == data_dir).orderBy(F.desc("finished")).first()
    return last and last["folder"]


def preprocess_train(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full train cleaning job: fit and save the state, clean the current train rows, write them.

    The run is listed as finished only when all is written, so later jobs never read half a run.
    """
    d = job_dir(spark, "preprocess", out_dir)
    current_train(spark, data_dir).write.parquet(f"{d}/current")
    cur = spark.read.parquet(f"{d}/current")
    state = fit_cleaning_state(cur).save(f"{d}/state")
    apply_cleaning(cur, state, train=True).write.partitionBy(spec.HORIZON).parquet(f"{d}/train_processed")
    run = spark.createDataFrame([(data_dir, d)], "data_dir string, folder string").withColumn("finished", F.current_timestamp())
    run.coalesce(1).write.json(f"{d}/finished")
    return spark.read.parquet(f"{d}/train_processed")


def preprocess_test(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the saved train state to the test panel (same drops, flags, fills and codes; unseen codes -1).

    The state is that of the latest train cleaning of the same data; without one, that job runs first.
    """
    require_train_test_contract(spark, data_dir)
    if last_train_run(spark, data_dir, out_dir) is None:
        preprocess_train(spark, data_dir, out_dir)
    state = prep.FittedState.load(spark, f"{last_train_run(spark, data_dir, out_dir)}/state", STATE_TABLES)
    d = job_dir(spark, "preprocess_test", out_dir)
    apply_cleaning(test_panel(spark, data_dir), state, train=False).write.partitionBy(spec.HORIZON).parquet(f"{d}/test_processed")
    return spark.read.parquet(f"{d}/test_processed")


def load_or_build_processed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The processed train table of an earlier run when there is one, else built from raw rows.

    A missing test table only turns scoring off (reported in the `scoring`
    column); any other read error raises.
    """
    run = last_train_run(spark, data_dir, out_dir)
    table = preprocess_train(spark, data_dir, out_dir) if run is None else spark.read.parquet(f"{run}/train_processed")
    scoring = True
    try:
        test_panel(spark, data_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        scoring = False
    return table.withColumn("scoring", F.lit(scoring))


def preprocess_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the panel before and after cleaning: feature count, missing cells, target kurtosis and per-horizon spread."""
    cur = stored(current_train(spark, data_dir), "current_train")
    state = fit_cleaning_state(cur)
    after = apply_cleaning(cur, state, train=True)

    def summary(df, stage, target):
        feats = [c for c in spec.numeric_features(df)]
        missing = sum(F.count_if(F.col(f).isNull()) for f in feats) if feats else F.lit(0)
        base = df.agg(
            F.lit(stage).alias("stage"),
            F.lit(len(feats)).alias("n_features"),
            missing.cast("long").alias("missing_cells"),
            F.kurtosis(target).alias("target_kurtosis"),
            F.count(F.lit(1)).cast("long").alias("n_rows"),
        )
        per_h = df.groupBy(spec.HORIZON).agg(F.stddev_samp(target).alias("std")).groupBy().pivot(spec.HORIZON, spec.HORIZONS).agg(F.first("std"))
        per_h = per_h.select(*[F.col(str(h)).alias(f"target_std_h{h}") for h in spec.HORIZONS])
        # both sides are single rows
        return base.crossJoin(per_h)

    return summary(cur, "before", spec.TARGET).unionByName(summary(after, "after", "y_target_clipped"))


# ---------------------------------------------------------------- reference SQL

POSITIVE_WEIGHT_ROWS_SQL = f"WITH {CURRENT_TRAIN_SQL} SELECT id, weight FROM cur WHERE weight > 0"

FIT_TARGET_STATE_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
y AS (SELECT horizon, y_target FROM cur WHERE y_target IS NOT NULL),
b AS (SELECT quantile_cont(y_target, 0.01) AS lo, quantile_cont(y_target, 0.99) AS hi FROM y)
SELECT horizon, lo AS clip_lo, hi AS clip_hi, avg(greatest(lo, least(hi, y_target))) AS target_mean,
       stddev_samp(greatest(lo, least(hi, y_target))) AS target_std, count(*) AS n_rows
FROM y, b GROUP BY horizon, lo, hi
"""

TARGET_ENCODING_STATS_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {TEST_SQL},
thr AS (SELECT round(0.88 * max(ts_index)) AS t FROM cur),
fit AS (SELECT * FROM cur WHERE ts_index <= (SELECT t FROM thr) AND y_target IS NOT NULL),
o AS (SELECT avg(y_target) AS m FROM fit),
sc AS (SELECT sub_category, avg(y_target) AS m FROM fit GROUP BY 1),
sd AS (SELECT sub_code, avg(y_target) AS m FROM fit GROUP BY 1),
r AS (SELECT 'train' AS split, id, sub_category, sub_code FROM cur UNION ALL SELECT 'test', id, sub_category, sub_code FROM tst)
SELECT split, id, coalesce(sc.m, o.m) AS sub_category_enc, coalesce(sd.m, o.m) AS sub_code_enc
FROM r LEFT JOIN sc USING (sub_category) LEFT JOIN sd USING (sub_code), o
"""

EXPANDING_TARGET_ENCODING_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {TEST_SQL},
r AS (SELECT a.id, (SELECT count(b.y_target) FROM cur b WHERE b.sub_category = a.sub_category AND b.ts_index < a.ts_index) AS n,
             (SELECT avg(b.y_target) FROM cur b WHERE b.sub_category = a.sub_category AND b.ts_index < a.ts_index) AS m,
             (SELECT coalesce(avg(b.y_target), 0) FROM cur b WHERE b.ts_index < a.ts_index) AS g FROM cur a),
f AS (SELECT sub_category, count(y_target) AS n, avg(y_target) AS m FROM cur GROUP BY 1),
g AS (SELECT coalesce(avg(y_target), 0) AS g FROM cur)
SELECT 'train' AS split, id, CASE WHEN n > 0 THEN n / (n + 50.0) * m + (1 - n / (n + 50.0)) * g ELSE g END AS encoded FROM r
UNION ALL
SELECT 'test', t.id, CASE WHEN f.n > 0 THEN f.n / (f.n + 50.0) * f.m + (1 - f.n / (f.n + 50.0)) * g.g ELSE g.g END
FROM tst t LEFT JOIN f USING (sub_category), g
"""

CLIP_SCALE_TARGET_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
y AS (SELECT id, horizon, y_target FROM cur WHERE y_target IS NOT NULL),
b AS (SELECT quantile_cont(y_target, 0.01) AS lo, quantile_cont(y_target, 0.99) AS hi FROM y),
c AS (SELECT id, horizon, greatest(lo, least(hi, y_target)) AS yc FROM y, b),
h AS (SELECT horizon, avg(yc) AS m, stddev_samp(yc) AS s FROM c GROUP BY 1)
SELECT id, horizon, yc AS y_target_clipped, CASE WHEN s IS NOT NULL AND s <> 0 THEN (yc - m) / s END AS y_target_hnorm
FROM c JOIN h USING (horizon)
"""
