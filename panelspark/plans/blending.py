"""Seed averaging, blending, clipping, neutralisation and scoring of model predictions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import spec
from panelspark.functions.stats import clip, finite_or_zero, skill_from_sums
from panelspark.operators.ranking import quantile_columns
from panelspark.operators.validation import skill_table, spearman_per_step_pct, weighted_rmse
from panelspark.session import job_dir, ship_package
from panelspark.sources.panel import CURRENT_TRAIN_SQL, TEST_SQL, current_train, model_scores, sql_is_nan, test_panel


def seed_means(scores: DataFrame) -> DataFrame:
    """(id, model, split, prediction, n_seeds): mean of the non-NaN predictions over seeds."""
    return scores.groupBy(spec.ID, "model", "split").agg(
        F.avg("prediction").alias("prediction"), F.count("prediction").cast("int").alias("n_seeds")
    )


def model_columns(scores: DataFrame, models: list[str], split: str | None = None) -> DataFrame:
    """One row per (id, split) with the seed mean of each model as a column, in one shuffle.

    `has_<m>` tells whether the model has any row for the id (its seed mean
    may still be NULL when every seed is NaN).
    """
    src = scores.where(F.col("split") == split) if split else scores
    aggs = []
    for m in models:
        is_m = F.col("model") == m
        aggs += [F.avg(F.when(is_m, F.col("prediction"))).alias(m), F.max(is_m).alias(f"has_{m}")]
    return src.groupBy(spec.ID, "split").agg(*aggs)


def seed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-wise mean of each model's predictions over its seeds."""
    return seed_means(model_scores(spark, data_dir))


def linear_weighted_blend(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Sum of weight x seed mean of the named models (weights not rescaled); ids missing a model are left out."""
    weights = weights or {"tree": 0.6, "net": 0.4}
    scores = model_scores(spark, data_dir)
    present = {r["model"] for r in scores.select("model").distinct().collect()}
    missing = sorted(set(weights) - present)
    if missing:
        raise ValueError(f"blend weights name models absent from the scores: {missing}")
    wide = model_columns(scores, list(weights))
    have_all = F.lit(True)
    for m in weights:
        have_all = have_all & F.coalesce(F.col(f"has_{m}"), F.lit(False))
    pred = sum(F.lit(w) * F.col(m) for m, w in weights.items())
    return wide.where(have_all).select(spec.ID, "split", pred.alias("prediction"))


def _holdout_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Holdout ids with both seed means, joined to current train rows with target and weight; and the count lost."""
    scores = model_scores(spark, data_dir)
    wide = model_columns(scores, ["tree", "net"], "holdout").where(F.col("tree").isNotNull() & F.col("net").isNotNull())
    cur = current_train(spark, data_dir).where(F.col(spec.TARGET).isNotNull() & F.col(spec.WEIGHT).isNotNull())
    joined = wide.join(cur.select(spec.ID, spec.HORIZON, spec.SUB_CATEGORY, spec.TS, spec.TARGET, spec.WEIGHT), spec.ID)
    return joined, wide


ALPHA_STEPS = 101


def alpha_search(pairs: DataFrame, steps: int = ALPHA_STEPS) -> DataFrame:
    """Per horizon: the alpha on the grid 0, 1/(steps-1), ..., 1 with the best skill of alpha*tree + (1-alpha)*net.

    The blend error is quadratic in alpha, so four weighted sums per horizon
    (sum w e1^2, sum w e2^2, sum w e1 e2, sum w y^2) score the whole grid on a
    table of horizons x grid points.  Ties take the smallest alpha.
    """
    y, w = F.col(spec.TARGET), F.col(spec.WEIGHT)
    e1, e2 = y - F.col("tree"), y - F.col("net")
    sums = pairs.groupBy(spec.HORIZON).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum(w * e1 * e1).alias("a"),
        F.sum(w * e2 * e2).alias("b"),
        F.sum(w * e1 * e2).alias("c"),
        F.sum(w * y * y).alias("d"),
    )
    grid = sums.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))).withColumn("alpha", F.col("k") / float(steps - 1))
    al = F.col("alpha")
    s_blend = al * al * F.col("a") + (1 - al) * (1 - al) * F.col("b") + 2 * al * (1 - al) * F.col("c")
    grid = grid.withColumn("skill", skill_from_sums(s_blend, F.col("d")))
    best = grid.groupBy(spec.HORIZON).agg(
        F.max_by(F.struct(F.col("skill"), (-F.col("k")).alias("nk")), F.struct(F.col("skill"), (-F.col("k")).alias("nk"))).alias("_b"),
        F.first("n").alias("n"),
        F.first("a").alias("a"),
        F.first("b").alias("b"),
        F.first("d").alias("d"),
    )
    return best.select(
        spec.HORIZON,
        (-F.col("_b.nk") / float(steps - 1)).alias("alpha"),
        "n",
        skill_from_sums(F.col("a"), F.col("d")).alias("skill_tree"),
        skill_from_sums(F.col("b"), F.col("d")).alias("skill_net"),
        F.col("_b.skill").alias("skill_blend"),
    )


def blend_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon, the best holdout mixing weight, and the skills of both parts and of the blend."""
    pairs, _ = _holdout_pairs(spark, data_dir)
    return alpha_search(pairs)


def blend_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seed-average, align the holdout with the target, search alpha per horizon, blend every test id and write.

    A horizon without holdout rows uses alpha 0.5; a missing side takes the
    other's value; both missing gives 0.  Writes the prediction file and a
    report of alpha and skills per horizon; returns the written predictions.
    """
    d = job_dir(spark, "blend_job", out_dir)
    pairs, wide = _holdout_pairs(spark, data_dir)
    n_both = wide.count()
    n_kept = pairs.count()
    lost = n_both - n_kept
    if lost:
        import warnings

        warnings.warn(f"{lost} holdout ids with both models were lost aligning to the target", stacklevel=2)
    alphas = alpha_search(pairs)
    alphas.write.mode("overwrite").json(f"{d}/alpha_report")
    test_wide = model_columns(model_scores(spark, data_dir), ["tree", "net"], "test").drop("split")
    tst = test_panel(spark, data_dir).select(spec.ID, spec.HORIZON)
    j = tst.join(test_wide, spec.ID, "left").join(F.broadcast(alphas.select(spec.HORIZON, "alpha")), spec.HORIZON, "left")
    a = F.coalesce(F.col("alpha"), F.lit(0.5))
    t, n = F.col("tree"), F.col("net")
    pred = F.when(t.isNotNull() & n.isNotNull(), a * t + (1 - a) * n).when(t.isNotNull(), t).when(n.isNotNull(), n).otherwise(F.lit(0.0))
    out = j.select(spec.ID, pred.alias("prediction"))
    out.write.mode("overwrite").option("header", True).csv(f"{d}/predictions")
    return spark.read.schema("id string, prediction double").option("header", True).csv(f"{d}/predictions")


def horizon_target_bounds(cur: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """(horizon, lo, hi): exact interpolated percentiles of the non-NULL train target per horizon."""
    y = cur.where(F.col(spec.TARGET).isNotNull()).select(spec.HORIZON, F.col(spec.TARGET).alias("x"))
    return quantile_columns(y, [spec.HORIZON], "x", {"lo": lower, "hi": upper}).drop("n")


def clip_to_bounds(preds: DataFrame, bounds: DataFrame, col: str = "prediction", out: str = "clipped") -> DataFrame:
    """Limit predictions to their horizon's bounds; unchanged without bounds; NULL stays NULL."""
    j = preds.join(F.broadcast(bounds), spec.HORIZON, "left")
    val = F.when(F.col("lo").isNull(), F.col(col)).otherwise(clip(col, "lo", "hi"))
    return j.withColumn(out, val).drop("lo", "hi")


def prediction_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit test tree predictions (seed means) to the 1st and 99th percentiles of their horizon's train target."""
    preds = seed_means(model_scores(spark, data_dir).where((F.col("model") == "tree") & (F.col("split") == "test")))
    tst = test_panel(spark, data_dir).select(spec.ID, spec.HORIZON)
    j = preds.join(tst, spec.ID)
    b = horizon_target_bounds(current_train(spark, data_dir))
    return clip_to_bounds(j, b).select(spec.ID, "clipped")


NEUTRAL_FEATURES = ["feature_al", "feature_am", "feature_cg", "feature_by"]


def neutralize(df: DataFrame, features: list[str], pred: str = "prediction", by: str = spec.TS, proportion: float = 1.0, out: str = "prediction_neutralized") -> DataFrame:
    """p - proportion * F F+ p within each `by` group (no intercept; missing features as 0).

    F+ p is the minimum-norm least-squares solution, pinv(F'F) F'p, so each
    group only needs F'F and F'p: summed by one aggregate into a table of one
    row per group, solved with a vectorised pseudo-inverse, and joined back.
    Groups with fewer than 2 rows or a NULL prediction keep p unchanged.
    """
    k = len(features)
    filled = df.select("*", *[finite_or_zero(f).alias(f"_f{i}") for i, f in enumerate(features)])
    xs = [F.col(f"_f{i}") for i in range(k)]
    p = F.col(pred)
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(p.isNull()).alias("_nulls")]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"_g{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(xs[i] * p).alias(f"_r{i}") for i in range(k)]
    stats = filled.groupBy(by).agg(*aggs)
    schema = T.StructType([stats.schema[by]] + [T.StructField(f"_b{i}", T.DoubleType()) for i in range(k)] + [T.StructField("_ok", T.BooleanType())])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            res = pd.DataFrame({by: pdf[by]})
            betas = np.zeros((len(pdf), k))
            ok = np.zeros(len(pdf), dtype=bool)
            for r in range(len(pdf)):
                row = pdf.iloc[r]
                if row["_rows"] < 2 or row["_nulls"] > 0:
                    continue
                g = np.zeros((k, k))
                for i in range(k):
                    for j in range(i, k):
                        g[i, j] = g[j, i] = row[f"_g{i}_{j}"]
                rhs = np.array([row[f"_r{i}"] for i in range(k)], dtype=float)
                try:
                    betas[r] = np.linalg.pinv(g, hermitian=True) @ rhs
                    ok[r] = True
                except np.linalg.LinAlgError:
                    pass
            for i in range(k):
                res[f"_b{i}"] = betas[:, i]
            res["_ok"] = ok
            yield res

    ship_package(stats.sparkSession)
    coefs = stats.mapInPandas(solve, schema)
    j = filled.join(coefs, by, "left")
    proj = sum(F.col(f"_b{i}") * xs[i] for i in range(k)) if k else F.lit(0.0)
    val = F.when(F.coalesce(F.col("_ok"), F.lit(False)), p - proportion * proj).otherwise(p)
    return j.withColumn(out, val).drop(*[f"_f{i}" for i in range(k)], *[f"_b{i}" for i in range(k)], "_ok")


def cross_section_neutralization(spark: SparkSession, data_dir: str, proportion: float = 1.0) -> DataFrame:
    """Remove from test tree predictions, within each step, their linear exposure to four features."""
    preds = seed_means(model_scores(spark, data_dir).where((F.col("model") == "tree") & (F.col("split") == "test")))
    tst = test_panel(spark, data_dir).select(spec.ID, spec.TS, *NEUTRAL_FEATURES)
    j = preds.join(tst, spec.ID)
    return neutralize(j, NEUTRAL_FEATURES, proportion=proportion).select(spec.ID, "prediction_neutralized")


def _tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = seed_means(model_scores(spark, data_dir).where((F.col("model") == "tree") & (F.col("split") == "holdout"))).where(F.col("prediction").isNotNull())
    cur = current_train(spark, data_dir).where(F.col(spec.TARGET).isNotNull() & F.col(spec.WEIGHT).isNotNull())
    return preds.select(spec.ID, "prediction").join(cur.select(spec.ID, spec.HORIZON, spec.SUB_CATEGORY, spec.TS, spec.TARGET, spec.WEIGHT), spec.ID)


def skill_report(rows: DataFrame) -> DataFrame:
    """Skill per (horizon, sub_category) segment, per horizon with the plain mean of its segment skills, and pooled."""
    seg = skill_table(rows, [spec.HORIZON, spec.SUB_CATEGORY]).cache()
    hor = seg.groupBy(spec.HORIZON).agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("d").alias("d"), F.avg("skill").alias("mean_segment_skill"))
    allr = seg.agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("d").alias("d"))
    a = seg.select(F.lit("segment").alias("level"), spec.HORIZON, spec.SUB_CATEGORY, "n", "skill", F.lit(None).cast("double").alias("mean_segment_skill"))
    b = hor.select(F.lit("horizon").alias("level"), spec.HORIZON, F.lit(None).cast("string").alias(spec.SUB_CATEGORY), "n", skill_from_sums("s", "d").alias("skill"), "mean_segment_skill")
    c = allr.where(F.col("n").isNotNull()).select(
        F.lit("all").alias("level"), F.lit(None).cast("int").alias(spec.HORIZON), F.lit(None).cast("string").alias(spec.SUB_CATEGORY), "n", skill_from_sums("s", "d").alias("skill"), F.lit(None).cast("double").alias("mean_segment_skill")
    )
    return a.unionByName(b).unionByName(c).withColumn("n", F.col("n").cast("long"))


def holdout_skill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted skill of the tree holdout predictions per segment, per horizon and pooled."""
    return skill_report(_tree_holdout(spark, data_dir))


def weighted_rmse_and_rank_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon: weighted RMSE and 100 x mean per-step Spearman of the tree holdout predictions."""
    rows = _tree_holdout(spark, data_dir).cache()
    rmse = rows.groupBy(spec.HORIZON).agg(weighted_rmse().alias("wrmse"))
    rho = spearman_per_step_pct(rows, [spec.HORIZON])
    return rmse.join(rho, spec.HORIZON, "left").select(spec.HORIZON, "wrmse", F.coalesce("spearman_pct", F.lit(0.0)).alias("spearman_pct"))


# ---------------------------------------------------------------- reference SQL

_SEED_SQL = f"""
sm AS (SELECT id, model, split, avg(CASE WHEN {sql_is_nan("prediction")} THEN NULL ELSE prediction END) AS p,
              count(CASE WHEN {sql_is_nan("prediction")} THEN NULL ELSE prediction END)::INT AS n_seeds
       FROM model_scores GROUP BY ALL)"""

SEED_AVERAGE_SQL = f"WITH {_SEED_SQL} SELECT id, model, split, p AS prediction, n_seeds FROM sm"

LINEAR_WEIGHTED_BLEND_SQL = f"""
WITH {_SEED_SQL},
w AS (SELECT id, split, max(CASE WHEN model = 'tree' THEN p END) AS t, max(CASE WHEN model = 'net' THEN p END) AS n,
             bool_or(model = 'tree') AS ht, bool_or(model = 'net') AS hn FROM sm GROUP BY ALL)
SELECT id, split, 0.6 * t + 0.4 * n AS prediction FROM w WHERE ht AND hn
"""

BLEND_ALPHA_SEARCH_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {_SEED_SQL},
w AS (SELECT id, max(CASE WHEN model = 'tree' THEN p END) AS t, max(CASE WHEN model = 'net' THEN p END) AS n
      FROM sm WHERE split = 'holdout' GROUP BY id),
r AS (SELECT horizon, y_target AS y, weight AS wt, t, n FROM w JOIN cur USING (id)
      WHERE t IS NOT NULL AND n IS NOT NULL AND y_target IS NOT NULL AND weight IS NOT NULL),
g AS (SELECT unnest(range(0, 101)) AS k),
s AS (SELECT horizon, k, k / 100.0 AS alpha, count(*) AS n, sum(wt * power(y - (k / 100.0 * t + (1 - k / 100.0) * n), 2)) AS s,
             sum(wt * y * y) AS d FROM r, g GROUP BY horizon, k),
sk AS (SELECT *, CASE WHEN d = 0 THEN 0 ELSE sqrt(1 - greatest(0, least(1, s / d))) END AS skill FROM s),
b AS (SELECT horizon, arg_max(alpha, skill * 1e6 - k * 1e-9) AS alpha FROM sk GROUP BY horizon)
SELECT b.horizon, b.alpha, sk.n, (SELECT skill FROM sk x WHERE x.horizon = b.horizon AND k = 100) AS skill_tree,
       (SELECT skill FROM sk x WHERE x.horizon = b.horizon AND k = 0) AS skill_net, sk.skill AS skill_blend
FROM b JOIN sk ON sk.horizon = b.horizon AND sk.alpha = b.alpha
"""

PREDICTION_CLIPPING_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {TEST_SQL}, {_SEED_SQL},
b AS (SELECT horizon, quantile_cont(y_target, 0.01) AS lo, quantile_cont(y_target, 0.99) AS hi FROM cur WHERE y_target IS NOT NULL GROUP BY horizon),
p AS (SELECT id, p FROM sm WHERE model = 'tree' AND split = 'test')
SELECT id, CASE WHEN lo IS NULL THEN p ELSE greatest(lo, least(hi, p)) END AS clipped
FROM p JOIN tst USING (id) LEFT JOIN b USING (horizon)
"""

HOLDOUT_SKILL_REPORT_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {_SEED_SQL},
r AS (SELECT horizon, sub_category, y_target AS y, weight AS w, p FROM sm JOIN cur USING (id)
      WHERE model = 'tree' AND split = 'holdout' AND p IS NOT NULL AND y_target IS NOT NULL AND weight IS NOT NULL),
seg AS (SELECT horizon, sub_category, count(*) AS n, sum(w * (y - p) ^ 2) AS s, sum(w * y * y) AS d FROM r GROUP BY ALL),
sk AS (SELECT *, CASE WHEN d = 0 THEN 0 ELSE sqrt(1 - greatest(0, least(1, s / d))) END AS skill FROM seg)
SELECT 'segment' AS level, horizon, sub_category, n, skill, NULL::DOUBLE AS mean_segment_skill FROM sk
UNION ALL
SELECT 'horizon', horizon, NULL, sum(n), CASE WHEN sum(d) = 0 THEN 0 ELSE sqrt(1 - greatest(0, least(1, sum(s) / sum(d)))) END, avg(skill) FROM sk GROUP BY horizon
UNION ALL
SELECT 'all', NULL, NULL, sum(n), CASE WHEN sum(d) = 0 THEN 0 ELSE sqrt(1 - greatest(0, least(1, sum(s) / sum(d)))) END, NULL FROM sk
"""
