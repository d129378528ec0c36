"""Dependence, drift and information-coefficient reports.

Correlations with the target are per-feature aggregates of a melted table;
feature-by-feature matrices come from summed per-partition moment matrices;
Spearman ranks are taken bucket by bucket.  Nothing holds a whole column in
one task, and only feature-sized results reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.functions.stats import centred, finite_or_null, is_finite, kolmogorov_q, level_of, safe_corr
from panelspark.operators.correlation import pair_moments, pairwise_corr, pairwise_moments
from panelspark.operators.rank_correlation import rank_correlations
from panelspark.operators.quantiles import in_chunks
from panelspark.operators.ranking import rank_in_groups
from panelspark.operators.reshape import every_name, long
from panelspark.session import ship_package, stored
from panelspark.sources.panel import CURRENT_TRAIN_SQL, TEST_SQL, current_train, holdout_threshold, read_table, steps_table, test_panel, typical_levels
from panelspark.operators.joins import bounded_broadcast


# Buckets that the values of a feature are sorted in, and the rows that their bounds are read from.
GAP_BUCKETS = 64
GAP_SAMPLE_ROWS = 200_000


def _target_pairs(cur: DataFrame, keys: list[str] | None = None, features: list[str] | None = None, levels: dict[str, float] | None = None) -> DataFrame:
    """(keys..., feature, x, y, xc) over complete finite pairs of each feature with the target.

    `xc` is x minus its column's typical level, for precise Pearson sums.
    """
    keys = list(keys or [])
    features = features or spec.double_features(cur)
    lg = long(cur, [*keys, spec.TARGET], features).withColumnRenamed(spec.TARGET, "y")
    return lg.where(is_finite("x") & is_finite("y")).withColumn("xc", centred("x", "feature", levels))


def target_correlations(cur: DataFrame, levels: dict[str, float] | None = None) -> DataFrame:
    """(feature, n, corr): Pearson of each DOUBLE feature with the target over complete finite pairs, NULL without any."""
    pairs = _target_pairs(cur, levels=levels)
    found = pairs.groupBy("feature").agg(F.count(F.lit(1)).cast("long").alias("n"), safe_corr("y", "xc").alias("corr"))
    return every_name(found, "feature", spec.double_features(cur)).withColumn("n", F.coalesce("n", F.lit(0)))


def target_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by |Pearson r| with the target; bands at 0.05, 0.02 and 0.01."""
    cur = current_train(spark, data_dir)
    c = target_correlations(cur, typical_levels(spark, data_dir, spec.double_features(cur)))
    abs_c = F.abs("corr")
    w = Window.orderBy(F.col("abs_corr").desc_nulls_last(), F.col("feature"))
    band = F.when(F.col("abs_corr").isNull(), F.lit(None).cast("string")).when(F.col("abs_corr") > 0.05, "strong").when(
        F.col("abs_corr") > 0.02, "weak"
    ).when(F.col("abs_corr") < 0.01, "none").otherwise("marginal")
    # one row per feature: the ordering window runs on a feature-sized table
    return c.select("feature", "corr", abs_c.alias("abs_corr")).select(
        "feature", "corr", "abs_corr", F.row_number().over(w).cast("int").alias("rank"), band.alias("band")
    )


def pearson_vs_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """|Pearson| and |Spearman| of each feature with the target, and their gap."""
    feats = spec.double_features(read_table(spark, data_dir, "panel_train"))
    cur = stored(current_train(spark, data_dir).select(spec.TARGET, *feats), "target_pairs")
    pairs = _target_pairs(cur, levels=typical_levels(spark, data_dir, feats))
    p = pairs.groupBy("feature").agg(safe_corr("y", "xc").alias("_p"))
    s = rank_correlations(cur, [], feats, spec.TARGET)
    return every_name(p.join(s, "feature", "full"), "feature", spec.double_features(cur)).select(
        "feature", F.abs("_p").alias("pearson"), F.abs("rho").alias("spearman"), (F.abs("rho") - F.abs("_p")).alias("gap")
    )


def segment_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed Spearman of each feature with the target per horizon and per sub_category."""
    feats = spec.double_features(read_table(spark, data_dir, "panel_train"))
    segments = [spec.HORIZON, spec.SUB_CATEGORY]
    cur = stored(current_train(spark, data_dir).select(*segments, spec.TARGET, *feats), "segment_pairs")
    found = [
        rank_correlations(cur, [by], feats, spec.TARGET).select(
            F.lit(by).alias("by"), F.col(by).cast("string").alias("value"), "feature", F.col("rho").alias("spearman"), "n"
        )
        for by in segments
    ]
    return found[0].unionByName(found[1])


def mean_shift_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """|train mean - test mean| / (train sample std + 1e-10) per feature, flagged above 0.5 and 1.0."""
    cur = current_train(spark, data_dir)
    tst = test_panel(spark, data_dir)
    feats = spec.double_features(cur) + [c for c in ("feature_a", "feature_ch") if c in cur.columns]
    lv = typical_levels(spark, data_dir, feats)
    # means and spread of the centred values keep full precision; the level is added back for display
    tr = long(cur, [], feats).where(is_finite("x")).withColumn("xc", centred("x", "feature", lv)).groupBy("feature").agg(
        F.avg("xc").alias("_mc_tr"), F.stddev_samp("xc").alias("_std")
    )
    te = long(tst, [], [f for f in feats if f in tst.columns]).where(is_finite("x")).withColumn("xc", centred("x", "feature", lv)).groupBy("feature").agg(
        F.avg("xc").alias("_mc_te")
    )
    j = every_name(tr.join(te, "feature", "full"), "feature", feats).withColumns(
        {"train_mean": F.col("_mc_tr") + level_of("feature", lv), "test_mean": F.col("_mc_te") + level_of("feature", lv)}
    )
    shift = F.abs(F.col("_mc_tr") - F.col("_mc_te")) / (F.coalesce(F.col("_std"), F.lit(0.0)) + 1e-10)
    j = j.withColumn("shift", shift)
    flag = F.when(F.col("shift").isNull(), F.lit(None).cast("string")).when(F.col("shift") > 1.0, "large").when(F.col("shift") > 0.5, "moderate").otherwise("none")
    return j.select("feature", "train_mean", "test_mean", "shift", flag.alias("flag"))


def largest_gaps(rows: DataFrame, features: list[str], buckets: int = GAP_BUCKETS) -> DataFrame:
    """(feature, ks, n, m): largest distance between the distribution functions of rows with `side` 0 and 1, and their counts.

    Values travel packed to buckets of their feature, which are sorted each on
    its own.  Cut points come from a sample and merely balance the buckets.
    """
    spark = rows.sparkSession
    ship_package(spark)
    size = rows.count()
    at = [i / buckets for i in range(1, buckets)]
    sample = rows.sample(min(1.0, GAP_SAMPLE_ROWS / max(size, 1)), 1).agg(*[F.percentile_approx(f, at).alias(f) for f in features]).first()
    cuts = {f: np.unique(sample[f] or []) for f in features}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_chunks(batches):
            side, out = table["side"].to_numpy(), []
            for f in features:
                known = table[f].is_valid().to_numpy()
                for s in (0, 1):
                    x = np.sort(table[f].to_numpy()[known & (side == s)])
                    ends = [0, *np.searchsorted(x, cuts[f], "right"), len(x)]
                    out += [(f, b, s, int(end - start), x[start:end].tobytes()) for b, (start, end) in enumerate(zip(ends, ends[1:])) if end > start]
            types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(v, t) for v, t in zip(zip(*out) if out else [[]] * 5, types)], ["feature", "b", "side", "n", "x"])

    packed = stored(rows.mapInArrow(pack, "feature string, b int, side int, n long, x binary"), "drift_values")
    before, total = {}, {f: [0, 0] for f in features}
    for r in sorted(packed.groupBy("feature", "b").agg(*[F.sum(F.when(F.col("side") == s, F.col("n")).otherwise(0)).alias(f"n{s}") for s in (0, 1)]).collect()):
        before[r.feature, r.b] = tuple(total[r.feature])
        total[r.feature] = [total[r.feature][0] + r.n0, total[r.feature][1] + r.n1]

    def gap(key: tuple[pa.Scalar, ...], found: pa.Table) -> pa.Table:
        f, b = (k.as_py() for k in key)
        side, x = found["side"].to_numpy(), found["x"].to_pylist()
        mine = [np.sort(np.frombuffer(b"".join(v for v, s in zip(x, side) if s == want))) for want in (0, 1)]
        ks = None
        if all(total[f]):
            shares = [(before[f, b][s] + np.searchsorted(mine[s], np.concatenate(mine), "right")) / total[f][s] for s in (0, 1)]
            ks = float(np.abs(shares[0] - shares[1]).max())
        return pa.table({"feature": [f], "ks": pa.array([ks], pa.float64())})

    gaps = packed.groupBy("feature", "b").applyInArrow(gap, "feature string, ks double").groupBy("feature").agg(F.max("ks").alias("ks"))
    sizes = spark.createDataFrame([(f, int(n), int(m)) for f, (n, m) in total.items() if n or m], "feature string, n long, m long")
    return gaps.join(F.broadcast(sizes), "feature")


def ks_drift(spark: SparkSession, data_dir: str, alpha: float = 0.001) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value per feature, train against test.

    Infinities take part as extremes.
    """
    tst = test_panel(spark, data_dir)
    feats = spec.double_features(read_table(spark, data_dir, "panel_train"))
    both = [f for f in feats if f in tst.columns]
    rows = current_train(spark, data_dir).select(F.lit(0).alias("side"), *feats).unionByName(tst.select(F.lit(1).alias("side"), *both), allowMissingColumns=True)
    d = largest_gaps(stored(rows, "drift_rows"), feats)
    en = F.sqrt(F.col("n") * F.col("m") / (F.col("n") + F.col("m")))
    p = kolmogorov_q((en + 0.12 + F.try_divide(F.lit(0.11), en)) * F.col("ks"))
    empty = (F.col("n") == 0) | (F.col("m") == 0)
    out = d.select("feature", F.when(~empty, F.col("ks")).alias("ks"), F.when(~empty, p).alias("p_value"))
    return every_name(out, "feature", feats).withColumn("significant", F.col("p_value") < alpha)


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared, train-only and test-only values of each key column (and the entity), and the unseen share of test rows."""
    ent = F.concat_ws("__", *[F.col(c) for c in spec.ENTITY])

    def keyed(df):
        return df.select(
            F.col(spec.CODE), F.col(spec.SUB_CODE), F.col(spec.SUB_CATEGORY), F.col(spec.HORIZON).cast("string").alias(spec.HORIZON), ent.alias("entity")
        ).unpivot([], [spec.CODE, spec.SUB_CODE, spec.SUB_CATEGORY, spec.HORIZON, "entity"], "column", "value")

    tr = keyed(current_train(spark, data_dir)).select("column", "value").distinct().withColumn("in_train", F.lit(True))
    te = keyed(test_panel(spark, data_dir)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_test"))
    j = tr.join(te, ["column", "value"], "full")
    in_tr = F.coalesce(F.col("in_train"), F.lit(False))
    in_te = F.col("n_test").isNotNull()
    return j.groupBy("column").agg(
        F.count_if(in_tr & in_te).cast("long").alias("n_shared"),
        F.count_if(in_tr & ~in_te).cast("long").alias("n_train_only"),
        F.count_if(~in_tr & in_te).cast("long").alias("n_test_only"),
        F.try_divide(F.sum(F.when(~in_tr, F.col("n_test")).otherwise(0)).cast("double"), F.sum("n_test").cast("double")).alias("unseen_share"),
    )


def missing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rate of each column present in both tables, on each side, and the difference."""
    cur = current_train(spark, data_dir)
    tst = test_panel(spark, data_dir)
    cols = [c for c in cur.columns if c in tst.columns]

    def rates(df):
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        return wide.unpivot(["_rows"], cols, "column", "_nm").select("column", F.try_divide(F.col("_nm").cast("double"), F.col("_rows")).alias("rate"))

    tr = rates(cur).withColumnRenamed("rate", "train_rate")
    te = rates(tst).withColumnRenamed("rate", "test_rate")
    return tr.join(te, "column").select("column", "train_rate", "test_rate", (F.col("test_rate") - F.col("train_rate")).alias("diff"))


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric features over pairwise-complete finite rows."""
    cur = current_train(spark, data_dir)
    feats = sorted(spec.double_features(cur) + [c for c in ("feature_a", "feature_ch") if c in cur.columns])
    return pairwise_corr(cur, feats)


def period_correlation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """|r| matrices of the first and second half of the train steps, and their change."""
    cur = current_train(spark, data_dir)
    steps = steps_table(cur)
    n = steps.count()
    tagged = cur.join(bounded_broadcast(steps, n), spec.TS).withColumn("period", F.when(F.col("pos") < n // 2, "early").otherwise("late"))
    feats = sorted(spec.double_features(cur))
    pc = pairwise_corr(tagged, feats, ["period"])
    wide = pc.groupBy("feature_1", "feature_2").agg(
        F.max(F.when(F.col("period") == "early", F.abs("corr"))).alias("early"),
        F.max(F.when(F.col("period") == "late", F.abs("corr"))).alias("late"),
    )
    return wide.withColumn("delta", F.col("late") - F.col("early"))


def rolling_corr_frobenius(spark: SparkSession, data_dir: str, window: int = 100, stride: int = 50) -> DataFrame:
    """Frobenius norm of the feature correlation matrix in sliding windows of steps.

    Each step belongs to at most window/stride windows; rows are tagged with
    their windows through the step table and one moment pass serves all windows.
    """
    cur = current_train(spark, data_dir)
    steps = steps_table(cur)
    n = steps.count()
    starts = [s for s in range(0, max(n - window, 0), stride)]
    feats = spec.double_features(cur)
    if not starts:
        return spark.createDataFrame([], "label int, norm double")
    win = spark.createDataFrame([(i, s) for i, s in enumerate(starts)], "win int, start int")
    tagged_steps = steps.join(F.broadcast(win), (F.col("pos") >= F.col("start")) & (F.col("pos") < F.col("start") + window))
    labels = steps.join(F.broadcast(win), F.col("pos") == F.col("start") + stride).select("win", F.col(spec.TS).cast("int").alias("label"))
    # one row per (step, window): about window/stride rows per step, bounded by the time span
    tagged_rows = sum(min(window, n - s) for s in starts)
    tagged = cur.join(bounded_broadcast(tagged_steps.select(spec.TS, "win"), tagged_rows), spec.TS)
    pc = pairwise_corr(tagged, feats, ["win"])
    k = len(feats)
    norm = pc.groupBy("win").agg(F.sqrt(F.lit(float(k)) + 2.0 * F.sum(F.coalesce(F.col("corr") ** 2, F.lit(0.0)))).alias("norm"))
    return norm.join(labels, "win").select("label", "norm")


def _corr_matrix(df: DataFrame, feats: list[str]) -> np.ndarray:
    """Feature-by-feature correlation matrix (small) from the distributed moment pass; NULL as 0."""
    pc = pairwise_corr(df, feats).collect()
    idx = {f: i for i, f in enumerate(feats)}
    m = np.eye(len(feats))
    for r in pc:
        i, j = idx[r["feature_1"]], idx[r["feature_2"]]
        v = 0.0 if r["corr"] is None else r["corr"]
        m[i, j] = m[j, i] = v
    return m


def complete_rows(df: DataFrame, feats: list[str]) -> DataFrame:
    """Rows in which every feature is finite."""
    return df.where(reduce(Column.__and__, [is_finite(f) for f in feats], F.lit(True)))


def feature_pca(spark: SparkSession, data_dir: str, max_components: int = 50, exclude: tuple[str, ...] = ("feature_u",)) -> DataFrame:
    """Principal components of standardised complete rows: variance shares and counts for 90% and 95%.

    The correlation matrix of complete rows comes from one distributed moment
    pass; its eigen-decomposition is feature-sized and runs on the Spark driver.
    """
    cur = current_train(spark, data_dir)
    feats = [f for f in spec.double_features(cur) if f not in exclude]
    complete = complete_rows(cur, feats)
    std = complete.agg(*[F.stddev_samp(f).alias(f) for f in feats]).first()
    keep = [f for f in feats if std[f] is not None and std[f] > 0]
    if not keep:
        return spark.createDataFrame([], "component int, share double, cum_share double, n90 int, n95 int")
    corr = _corr_matrix(complete.select(*keep), keep)
    ev = np.sort(np.linalg.eigvalsh(corr))[::-1]
    ev = np.clip(ev, 0.0, None)
    share = ev / ev.sum()
    cum = np.cumsum(share)
    n90 = int(np.searchsorted(cum, 0.9 - 1e-12) + 1)
    n95 = int(np.searchsorted(cum, 0.95 - 1e-12) + 1)
    rows = [(i + 1, float(share[i]), float(cum[i]), n90, n95) for i in range(min(max_components, len(ev)))]
    return spark.createDataFrame(rows, "component int, share double, cum_share double, n90 int, n95 int")


def ward_clusters(names: list[str], dist: np.ndarray, cut: float) -> list[int]:
    """Agglomerative Ward clustering (Lance-Williams updates) cut at height `cut`; 1-based labels."""
    k = len(names)
    d = dist.astype(float).copy()
    np.fill_diagonal(d, np.inf)
    size = {i: 1 for i in range(k)}
    members = {i: [i] for i in range(k)}
    active = set(range(k))
    while len(active) > 1:
        act = sorted(active)
        sub = d[np.ix_(act, act)]
        a, b = np.unravel_index(np.argmin(sub), sub.shape)
        i, j = act[a], act[b]
        h = d[i, j]
        if h > cut:
            break
        ni, nj = size[i], size[j]
        for m in act:
            if m in (i, j):
                continue
            nm = size[m]
            t = ni + nj + nm
            v = ((ni + nm) * d[i, m] ** 2 + (nj + nm) * d[j, m] ** 2 - nm * h**2) / t
            d[i, m] = d[m, i] = math.sqrt(max(v, 0.0))
        d[j, :] = np.inf
        d[:, j] = np.inf
        size[i] = ni + nj
        members[i] += members.pop(j)
        active.remove(j)
    labels = [0] * k
    for lab, root in enumerate(sorted(members, key=lambda r: min(members[r])), start=1):
        for m in members[root]:
            labels[m] = lab
    return labels


def feature_clusters_ward(spark: SparkSession, data_dir: str, cut: float = 0.7) -> DataFrame:
    """Group features by Ward clustering on the distance 1 - |r|, cut at `cut`.

    Correlations come from rows where every feature is finite.  A feature
    without any finite value would leave no such row, so it stands alone.
    """
    cur = current_train(spark, data_dir)
    feats = spec.double_features(cur)
    filled = cur.agg(*[F.count(finite_or_null(f)).alias(f) for f in feats]).first()
    used = [f for f in feats if filled[f]]
    found = _corr_matrix(complete_rows(cur, used), used)
    corr = np.eye(len(feats))
    at = [feats.index(f) for f in used]
    corr[np.ix_(at, at)] = found
    labels = ward_clusters(feats, 1.0 - np.abs(corr), cut)
    sizes = {lab: labels.count(lab) for lab in labels}
    rows = [(f, lab, sizes[lab]) for f, lab in zip(feats, labels)]
    return spark.createDataFrame(rows, "feature string, cluster int, cluster_size int")


def mutual_information(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Mutual information (nats) of each feature with the target.

    A nearest-neighbour estimator needs each point's neighbours in the joint
    space, which does not distribute; the estimate here is the plug-in value
    over equal-frequency bins (approximate quantile edges per feature and for
    the target), from joint counts.  Same purpose, different values.
    """
    feats = spec.double_features(read_table(spark, data_dir, "panel_train"))
    cur = stored(current_train(spark, data_dir).select(spec.TARGET, *feats), "information_pairs")
    pairs = _target_pairs(cur)
    probs = [i / bins for i in range(1, bins)]
    edges = pairs.groupBy("feature").agg(F.percentile_approx("x", probs, 10000).alias("_ex"), F.percentile_approx("y", probs, 10000).alias("_ey"))
    cuts = {r.feature: (np.array(r._ex), np.array(r._ey)) for r in edges.collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many pairs of this task's rows fall into each joint bin."""
        found = {f: np.zeros(bins * bins, np.int64) for f in cuts}
        for batch in batches:
            y = batch[spec.TARGET].to_numpy(zero_copy_only=False)
            for f, (ex, ey) in cuts.items():
                x = batch[f].to_numpy(zero_copy_only=False)
                known = np.isfinite(x) & np.isfinite(y)
                place = np.searchsorted(ex, x[known], "left") * bins + np.searchsorted(ey, y[known], "left")
                found[f] += np.bincount(place, minlength=bins * bins)
        for f, n in found.items():
            at = np.flatnonzero(n)
            yield pa.record_batch({"feature": pa.array([f] * len(at), pa.string()), "bx": at // bins, "by": at % bins, "nxy": n[at]})

    counts = cur.mapInArrow(count, "feature string, bx long, by long, nxy long")
    joint = counts.groupBy("feature", "bx", "by").agg(F.sum("nxy").alias("nxy"))
    w_f = Window.partitionBy("feature")
    joint = joint.withColumns(
        {
            "n": F.sum("nxy").over(w_f),
            "nx": F.sum("nxy").over(Window.partitionBy("feature", "bx")),
            "ny": F.sum("nxy").over(Window.partitionBy("feature", "by")),
        }
    )
    term = (F.col("nxy") / F.col("n")) * F.log(F.col("nxy") * F.col("n") / (F.col("nx") * F.col("ny")))
    return joint.groupBy("feature").agg(F.greatest(F.sum(term), F.lit(0.0)).alias("mi"), F.first("n").cast("long").alias("n"))


def composite_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the mean of four ranks: |Pearson|, |Spearman| and MI descending, KS drift ascending."""
    pv = pearson_vs_spearman(spark, data_dir)
    mi = mutual_information(spark, data_dir).select("feature", "mi")
    ks = ks_drift(spark, data_dir).select("feature", "ks")
    t = pv.join(mi, "feature", "full").join(ks, "feature", "full")
    for c, desc in (("pearson", True), ("spearman", True), ("mi", True), ("ks", False)):
        val = F.when(F.lit(desc), -F.col(c)).otherwise(F.col(c))
        t = t.withColumn("_v_" + c, val)
        t = rank_in_groups(t.withColumn("_one", F.lit(1)), ["_one"], "_v_" + c, f"rank_{c}").drop("_one", "_v_" + c)
    ranks = [F.col(f"rank_{c}") for c in ("pearson", "spearman", "mi", "ks")]
    n_ok = sum(F.when(r.isNotNull(), 1).otherwise(0) for r in ranks)
    total = sum(F.coalesce(r, F.lit(0.0)) for r in ranks)
    t = t.withColumn("composite", F.try_divide(total, n_ok))
    return t.select("feature", "pearson", "spearman", "mi", "ks", "rank_pearson", "rank_spearman", "rank_mi", "rank_ks", "composite").orderBy(
        F.col("composite").asc_nulls_last(), "feature"
    )


def target_mean_acf(spark: SparkSession, data_dir: str, lags_all: int = 100, lags_horizon: int = 50) -> DataFrame:
    """Autocorrelation of the per-step mean target, overall and per horizon, with the 95% band.

    The per-step means form a small table (scopes x steps); lagged pairs are
    an equi-join of that table with itself on (scope, position + lag).
    """
    cur = current_train(spark, data_dir).where(F.col(spec.TARGET).isNotNull())
    per_all = cur.groupBy(spec.TS).agg(F.avg(spec.TARGET).alias("x")).withColumn("scope", F.lit("all"))
    per_h = cur.groupBy(spec.HORIZON, spec.TS).agg(F.avg(spec.TARGET).alias("x")).select(
        spec.TS, "x", F.col(spec.HORIZON).cast("string").alias("scope")
    )
    per = per_all.unionByName(per_h)
    w = Window.partitionBy("scope")
    per = per.withColumns(
        {
            "pos": F.row_number().over(w.orderBy(spec.TS)) - 1,
            "n": F.count(F.lit(1)).over(w),
            "d": F.col("x") - F.avg("x").over(w),
        }
    )
    per = per.withColumn("den", F.sum(F.col("d") * F.col("d")).over(w))
    maxlag = F.when(F.col("scope") == "all", lags_all).otherwise(lags_horizon)
    left = per.where("n > 1").select("scope", "pos", "d", "n", "den", F.explode(F.sequence(F.lit(1), F.least(maxlag, F.col("n") - 1))).alias("lag"))
    right = per.select("scope", F.col("pos").alias("pos2"), F.col("d").alias("d2"))
    pairs = left.join(right, (left["scope"] == right["scope"]) & (right["pos2"] == left["pos"] + left["lag"])).drop(right["scope"])
    acf = pairs.groupBy("scope", "lag").agg(
        F.try_divide(F.sum(F.col("d") * F.col("d2")), F.first("den")).alias("acf"), F.first("n").alias("_n")
    )
    return acf.select("scope", F.col("lag").cast("int").alias("lag"), "acf", (1.96 / F.sqrt(F.col("_n"))).alias("band"))


def smoothed_trend_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step mean of each feature, trailing means over 50/200/500 steps, and 100-step rolling mean and std."""
    cur = current_train(spark, data_dir)
    lg = long(cur, [spec.TS], spec.double_features(cur))
    per = lg.groupBy(spec.TS, "feature").agg(F.avg("x").alias("step_mean"))
    w = Window.partitionBy("feature").orderBy(spec.TS)
    return per.select(
        spec.TS,
        "feature",
        "step_mean",
        F.avg("step_mean").over(w.rowsBetween(-49, 0)).alias("trend50"),
        F.avg("step_mean").over(w.rowsBetween(-199, 0)).alias("trend200"),
        F.avg("step_mean").over(w.rowsBetween(-499, 0)).alias("trend500"),
        F.avg("step_mean").over(w.rowsBetween(-99, 0)).alias("stab_mean100"),
        F.stddev_samp("step_mean").over(w.rowsBetween(-99, 0)).alias("stab_std100"),
    )


# ---------------------------------------------------------------- information coefficients


def holdout_rows(cur: DataFrame, fraction: float = 0.88) -> DataFrame:
    return cur.where(F.col(spec.TS) > holdout_threshold(cur, fraction))


def information_coefficients(rows: DataFrame, features: list[str], by: list[str] | None = None, weight: str = spec.WEIGHT) -> DataFrame:
    """Per group and feature: ic (Pearson), rank_ic (Spearman) and wic (weighted Pearson) with the target.

    ic and wic are NULL below 10 pairs and 0 when a (weighted) population std
    is under 1e-10; rank_ic is NULL below 10 pairs or for constant input.
    `rows` is read several times, so it should be cheap to read.
    """
    by = list(by or [spec.HORIZON])
    keys = [*by, "feature"]
    base = pair_moments(rows, by, features, spec.TARGET, weight)
    n, wn, sw = F.col("n"), F.col("wn"), F.col("w_sum")
    ic = F.when(n < 10, F.lit(None).cast("double")).when(
        (F.sqrt(F.col("xx") / n) < 1e-10) | (F.sqrt(F.col("yy") / n) < 1e-10), F.lit(0.0)
    ).otherwise(F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")))
    wic = F.when((wn < 10) | (sw == 0), F.lit(None).cast("double")).when(
        (F.sqrt(F.try_divide("w_xx", sw)) < 1e-10) | (F.sqrt(F.try_divide("w_yy", sw)) < 1e-10), F.lit(0.0)
    ).otherwise(F.col("w_xy") / F.sqrt(F.col("w_xx") * F.col("w_yy")))
    base = base.select(*keys, "n", ic.alias("ic"), wic.alias("wic"))
    s = rank_correlations(rows, by, features, spec.TARGET).select(*keys, F.when(F.col("n") >= 10, F.col("rho")).alias("rank_ic"))
    return base.join(s, keys, "left").select(*keys, "ic", "rank_ic", "wic", F.col("n").cast("long").alias("n"))


def feature_ic_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout information coefficients of each DOUBLE feature per horizon."""
    cur = current_train(spark, data_dir)
    feats = spec.double_features(cur)
    rows = stored(holdout_rows(cur).select(spec.HORIZON, spec.TARGET, spec.WEIGHT, *feats), "holdout_pairs")
    return information_coefficients(rows, feats)


def top_features_by_ic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per horizon, the k features with the largest |holdout IC| (ties by name)."""
    ic = feature_ic_by_horizon(spark, data_dir).where(F.col("ic").isNotNull())
    w = Window.partitionBy(spec.HORIZON).orderBy(F.abs("ic").desc(), F.col("feature"))
    return ic.select(spec.HORIZON, F.row_number().over(w).cast("int").alias("rank"), "feature", "ic").where(F.col("rank") <= k)


# ---------------------------------------------------------------- reference SQL

_DOUBLE_FEATURES = [c for c in __import__("panelspark.sources.panel", fromlist=["x"]).PANEL_DOUBLE_COLUMNS if c.startswith("feature_")]
_UNPIVOT_FEATURES = ", ".join(_DOUBLE_FEATURES)

TARGET_CORRELATION_RANK_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
l AS (UNPIVOT (SELECT y_target, {_UNPIVOT_FEATURES} FROM cur) ON {_UNPIVOT_FEATURES} INTO NAME feature VALUE x),
p0 AS (SELECT feature, x, y_target AS y FROM l WHERE x IS NOT NULL AND isfinite(x) AND y_target IS NOT NULL AND isfinite(y_target)),
p AS (SELECT *, x - min(x) OVER (PARTITION BY feature) AS xc FROM p0),
c AS (SELECT feature, CASE WHEN regr_sxx(y, xc) > 0 AND regr_syy(y, xc) > 0 AND count(*) >= 2
                           THEN regr_sxy(y, xc) / sqrt(regr_sxx(y, xc) * regr_syy(y, xc)) END AS corr FROM p GROUP BY feature)
SELECT feature, corr, abs(corr) AS abs_corr,
       row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, feature)::INT AS rank,
       CASE WHEN corr IS NULL THEN NULL WHEN abs(corr) > 0.05 THEN 'strong' WHEN abs(corr) > 0.02 THEN 'weak'
            WHEN abs(corr) < 0.01 THEN 'none' ELSE 'marginal' END AS band
FROM c
"""

PEARSON_VS_SPEARMAN_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
l AS (UNPIVOT (SELECT y_target, {_UNPIVOT_FEATURES} FROM cur) ON {_UNPIVOT_FEATURES} INTO NAME feature VALUE x),
p0 AS (SELECT feature, x, y_target AS y FROM l WHERE x IS NOT NULL AND isfinite(x) AND y_target IS NOT NULL AND isfinite(y_target)),
p AS (SELECT *, x - min(x) OVER (PARTITION BY feature) AS xc FROM p0),
r AS (SELECT feature, x, xc, y, rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - rank() OVER (PARTITION BY feature ORDER BY x)) / 2.0 AS rx,
             rank() OVER (PARTITION BY feature ORDER BY y) + (count(*) OVER (PARTITION BY feature ORDER BY y RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - rank() OVER (PARTITION BY feature ORDER BY y)) / 2.0 AS ry FROM p),
c AS (SELECT feature,
        CASE WHEN count(*) >= 2 AND regr_sxx(y, xc) > 0 AND regr_syy(y, xc) > 0 THEN abs(regr_sxy(y, xc) / sqrt(regr_sxx(y, xc) * regr_syy(y, xc))) END AS pearson,
        CASE WHEN count(*) >= 2 AND regr_sxx(ry, rx) > 0 AND regr_syy(ry, rx) > 0 THEN abs(regr_sxy(ry, rx) / sqrt(regr_sxx(ry, rx) * regr_syy(ry, rx))) END AS spearman
      FROM r GROUP BY feature)
SELECT feature, pearson, spearman, spearman - pearson AS gap FROM c
"""

MEAN_SHIFT_DRIFT_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {TEST_SQL},
a AS (UNPIVOT (SELECT {_UNPIVOT_FEATURES}, feature_a::DOUBLE AS feature_a, feature_ch::DOUBLE AS feature_ch FROM cur)
      ON {_UNPIVOT_FEATURES}, feature_a, feature_ch INTO NAME feature VALUE x),
b AS (UNPIVOT (SELECT {_UNPIVOT_FEATURES}, feature_a::DOUBLE AS feature_a, feature_ch::DOUBLE AS feature_ch FROM tst)
      ON {_UNPIVOT_FEATURES}, feature_a, feature_ch INTO NAME feature VALUE x),
lv AS (SELECT feature, min(x) AS lv FROM a WHERE isfinite(x) GROUP BY feature),
ta AS (SELECT feature, avg(x - lv) AS mc, stddev_samp(x - lv) AS sd FROM a JOIN lv USING (feature) WHERE isfinite(x) GROUP BY feature),
tb AS (SELECT feature, avg(x - coalesce(lv, 0)) AS mc, any_value(coalesce(lv, 0)) AS lv FROM b LEFT JOIN lv USING (feature) WHERE isfinite(x) GROUP BY feature),
d AS (SELECT feature, ta.mc + lv.lv AS train_mean, tb.mc + tb.lv AS test_mean, abs(ta.mc - tb.mc) / (coalesce(sd, 0) + 1e-10) AS shift
      FROM ta FULL JOIN tb USING (feature) LEFT JOIN lv USING (feature))
SELECT feature, train_mean, test_mean, shift,
       CASE WHEN shift IS NULL THEN NULL WHEN shift > 1.0 THEN 'large' WHEN shift > 0.5 THEN 'moderate' ELSE 'none' END AS flag
FROM d
"""

CATEGORY_OVERLAP_SQL = f"""
WITH {CURRENT_TRAIN_SQL}, {TEST_SQL},
k AS (SELECT 'code' AS col, code AS v, 'tr' AS side FROM cur UNION ALL SELECT 'sub_code', sub_code, 'tr' FROM cur
      UNION ALL SELECT 'sub_category', sub_category, 'tr' FROM cur UNION ALL SELECT 'horizon', horizon::VARCHAR, 'tr' FROM cur
      UNION ALL SELECT 'entity', code || '__' || sub_code || '__' || sub_category, 'tr' FROM cur
      UNION ALL SELECT 'code', code, 'te' FROM tst UNION ALL SELECT 'sub_code', sub_code, 'te' FROM tst
      UNION ALL SELECT 'sub_category', sub_category, 'te' FROM tst UNION ALL SELECT 'horizon', horizon::VARCHAR, 'te' FROM tst
      UNION ALL SELECT 'entity', code || '__' || sub_code || '__' || sub_category, 'te' FROM tst),
v AS (SELECT col, v, bool_or(side = 'tr') AS in_tr, count(*) FILTER (WHERE side = 'te') AS n_te FROM k GROUP BY col, v)
SELECT col AS "column", count(*) FILTER (WHERE in_tr AND n_te > 0) AS n_shared,
       count(*) FILTER (WHERE in_tr AND n_te = 0) AS n_train_only, count(*) FILTER (WHERE NOT in_tr AND n_te > 0) AS n_test_only,
       sum(CASE WHEN NOT in_tr THEN n_te ELSE 0 END) / sum(n_te) AS unseen_share
FROM v GROUP BY col
"""

TARGET_MEAN_ACF_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
m AS (SELECT 'all' AS scope, ts_index, avg(y_target) AS x FROM cur WHERE y_target IS NOT NULL GROUP BY ts_index
      UNION ALL SELECT horizon::VARCHAR, ts_index, avg(y_target) FROM cur WHERE y_target IS NOT NULL GROUP BY horizon, ts_index),
p AS (SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY ts_index) - 1 AS pos, x - avg(x) OVER (PARTITION BY scope) AS d,
             count(*) OVER (PARTITION BY scope) AS n FROM m),
den AS (SELECT scope, sum(d * d) AS den, max(n) AS n FROM p GROUP BY scope),
lags AS (SELECT scope, unnest(range(1, CASE WHEN scope = 'all' THEN 101 ELSE 51 END)) AS lag FROM den)
SELECT l.scope, l.lag::INT AS lag, sum(a.d * b.d) / max(den.den) AS acf, 1.96 / sqrt(max(den.n)) AS band
FROM lags l JOIN den USING (scope) JOIN p a ON a.scope = l.scope JOIN p b ON b.scope = l.scope AND b.pos = a.pos + l.lag
WHERE l.lag < den.n
GROUP BY l.scope, l.lag
"""
