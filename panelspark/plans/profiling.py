"""Profiling reports of the panel: repeats, gaps, domains, moments, quantiles.

Each report returns the table behind a chart or a printout.  Reports over
many columns melt them into a long table first, so one aggregate (one job)
serves all columns.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import spec
from panelspark.functions.distributions import normal_ppf_udf
from panelspark.functions.stats import bias_corrected_kurt, bias_corrected_skew, clip, finite_or_null, is_finite
from panelspark.operators.ranking import bucketed_cumulative, exact_quantiles, quantile_columns
from panelspark.operators.reshape import explode_structs, long, long_text
from panelspark.sources.panel import CURRENT_TRAIN_SQL, current_train, nan_as_null, read_table
from panelspark.session import ship_package


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated whole rows and repeated ids in the raw train deliveries.

    Whole rows group with NULL = NULL and NaN = NaN.  The first aggregate
    collapses identical rows; the second, per id, counts versions.
    """
    raw = read_table(spark, data_dir, "panel_train")
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_id = rows.groupBy(spec.ID).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_c").alias("_rows"), F.sum(F.col("_c") - 1).alias("_dups"))
    return per_id.agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_ids"),
        F.sum("_dups").cast("long").alias("dup_rows"),
        F.sum(F.col("_rows") - 1).cast("long").alias("dup_ids"),
        F.count_if(F.col("_versions") > 1).cast("long").alias("conflicting_ids"),
    )


def _tier(pct):
    return F.when(pct == 0, "none").when(pct < 1, "low").when(pct <= 5, "medium").otherwise("high")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share per column of the current train rows, in tiers at 1% and 5%."""
    cur = current_train(spark, data_dir)
    cols = cur.columns
    wide = cur.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    melted = wide.unpivot(["_rows"], cols, "column", "n_missing")
    pct = F.when(F.col("_rows") > 0, 100.0 * F.col("n_missing") / F.col("_rows"))
    out = melted.select("column", F.col("n_missing").cast("long").alias("n_missing"), pct.alias("pct"))
    return out.withColumn("tier", _tier(F.col("pct"))).orderBy(F.col("pct").desc(), F.col("column"))


def _render(v, dtype: T.DataType) -> str | None:
    if v is None:
        return None
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        if math.isinf(v):
            return "Infinity" if v > 0 else "-Infinity"
        return repr(float(v))
    if isinstance(dtype, T.TimestampType):
        return datetime.fromtimestamp(v / 1_000_000, tz=timezone.utc).isoformat()
    return str(v)


def column_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, exact distinct count and range of every column of the current train rows.

    Distinct counts come from one melted aggregate (map-side partial
    aggregation removes repeats before the shuffle); ranges from one wide
    aggregate.  Only one row per column reaches the Spark driver, to be
    rendered as text.
    """
    cur = current_train(spark, data_dir)
    fields = cur.schema.fields

    def norm(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return (c + F.lit(0.0)).cast("string")
        if isinstance(f.dataType, T.TimestampType):
            return F.unix_micros(c).cast("string")
        return c.cast("string")

    melted = cur.select(*[norm(f).alias(f.name) for f in fields]).unpivot([], [f.name for f in fields], "column", "value")
    distinct = (
        melted.where(F.col("value").isNotNull()).select("column", "value").distinct()
        .groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    nd = {r["column"]: r["n_distinct"] for r in distinct.collect()}

    def bound(f, fn):
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        return fn(c).alias(f"{fn.__name__}_{f.name}")

    rng = cur.agg(*[bound(f, F.min) for f in fields], *[bound(f, F.max) for f in fields]).first()
    rows = [
        (
            f.name,
            f.dataType.simpleString().lower(),
            int(nd.get(f.name, 0)),
            _render(rng[f"min_{f.name}"], f.dataType),
            _render(rng[f"max_{f.name}"], f.dataType),
        )
        for f in fields
    ]
    return spark.createDataFrame(rows, "column string, data_type string, n_distinct bigint, min_value string, max_value string")


def _numeric_long(cur: DataFrame) -> DataFrame:
    return long(cur, [], spec.profiled_numeric_columns(cur), "column", "x")


def outlier_audit(spark: SparkSession, data_dir: str, z: float = 10.0) -> DataFrame:
    """Per numeric column: infinities, and finite values more than `z` sample stds from the mean."""
    lg = _numeric_long(current_train(spark, data_dir))
    fin = finite_or_null("x")
    mom = lg.groupBy("column").agg(
        F.count_if(F.abs("x") == float("inf")).alias("n_inf"),
        F.avg(fin).alias("_mean"),
        F.stddev_samp(fin).alias("_std"),
    )
    ext = lg.join(mom, "column").groupBy("column").agg(
        F.first("n_inf").alias("n_inf"),
        F.first("_std").alias("_std"),
        F.count_if(is_finite("x") & (F.abs(F.col("x") - F.col("_mean")) > z * F.col("_std"))).alias("_ext"),
    )
    return ext.select(
        "column",
        F.col("n_inf").cast("long").alias("n_inf"),
        F.when(F.col("_std").isNotNull() & (F.col("_std") > 0), F.col("_ext")).cast("long").alias("n_extreme"),
    )


def describe_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max, bias-corrected skewness and excess kurtosis per numeric column."""
    every = _numeric_long(current_train(spark, data_dir))
    lg = every.where(is_finite("x"))
    # All rows are grouped, so that a column without any finite value keeps its row.
    mom = every.withColumn("x", finite_or_null("x")).groupBy("column").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.skewness("x").alias("_g1"),
        F.kurtosis("x").alias("_g2"),
    )
    qs = quantile_columns(lg, ["column"], "x", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    n = F.col("count").cast("double")
    ok = F.col("std").isNotNull() & (F.col("std") > 0)
    return mom.join(qs, "column", "left").select(
        "column",
        F.col("count").cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
        F.when(ok, bias_corrected_skew(n, F.col("_g1"))).alias("skew"),
        F.when(ok, bias_corrected_kurt(n, F.col("_g2"))).alias("kurt"),
    )


def sign_profile(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = (spec.TARGET, spec.WEIGHT)) -> DataFrame:
    """Count and share of negative, zero and positive values (negative zero counts as zero)."""
    cur = current_train(spark, data_dir)
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__all"),
            F.count_if(x < 0).alias(f"{c}__negative"),
            F.count_if(x == 0).alias(f"{c}__zero"),
            F.count_if(x > 0).alias(f"{c}__positive"),
        ]
    wide = cur.agg(*aggs)
    parts = []
    for c in columns:
        for s in ("negative", "zero", "positive"):
            parts.append(
                F.struct(
                    F.lit(c).alias("column"),
                    F.lit(s).alias("sign"),
                    F.col(f"{c}__{s}").cast("long").alias("n"),
                    F.try_divide(F.col(f"{c}__{s}").cast("double"), F.col(f"{c}__all")).alias("share"),
                )
            )
    return wide.select(F.inline(F.array(*parts)))


def _target_segments(cur: DataFrame) -> DataFrame:
    y = cur.where(F.col(spec.TARGET).isNotNull())
    by_h = y.select(F.lit("horizon").alias("by"), F.col(spec.HORIZON).cast("string").alias("value"), F.col(spec.TARGET).alias("x"))
    by_c = y.select(F.lit("sub_category").alias("by"), F.col(spec.SUB_CATEGORY).alias("value"), F.col(spec.TARGET).alias("x"))
    return by_h.unionByName(by_c)


def target_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target count, mean, sample std, median, p1 and p99 by horizon and by sub_category."""
    seg = _target_segments(current_train(spark, data_dir))
    mom = seg.groupBy("by", "value").agg(F.count("x").cast("long").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    qs = quantile_columns(seg, ["by", "value"], "x", {"median": 0.5, "p1": 0.01, "p99": 0.99}).drop("n")
    return mom.join(qs, ["by", "value"], "left").select("by", "value", "n", "mean", "std", "median", "p1", "p99")


WEIGHT_QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
TARGET_QUANTILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def weight_target_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quantiles: nine for the weight and the deciles of the target."""
    cur = current_train(spark, data_dir)
    w = exact_quantiles(cur.select(F.col(spec.WEIGHT).alias("x")), [], "x", WEIGHT_QUANTILES)
    y = exact_quantiles(cur.select(F.col(spec.TARGET).alias("x")), [], "x", TARGET_QUANTILES)
    return w.select(F.lit(spec.WEIGHT).alias("column"), "q", F.col("x").alias("value")).unionByName(
        y.select(F.lit(spec.TARGET).alias("column"), "q", F.col("x").alias("value"))
    )


def value_frequencies(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("code", "sub_category", "horizon", "feature_ch")) -> DataFrame:
    """Frequency and share of each value (as text, NULL kept) of key and ordinal columns, with most/least flags."""
    cur = current_train(spark, data_dir)
    lg = long_text(cur, [], list(columns))
    freq = lg.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column")
    return freq.select(
        "column",
        "value",
        F.col("n").cast("long").alias("n"),
        (F.col("n") / F.sum("n").over(w)).alias("share"),
        (F.col("n") == F.max("n").over(w)).alias("is_most"),
        (F.col("n") == F.min("n").over(w)).alias("is_least"),
    )


def equal_width_histogram(
    spark: SparkSession, data_dir: str, column: str = spec.TARGET, bins: int = 50, lower_q: float = 0.01, upper_q: float = 0.99, min_distinct: int = 20
) -> DataFrame:
    """Equal-width bin counts after clipping to the percentile limits, or plain frequencies for few distinct values."""
    cur = current_train(spark, data_dir)
    vals = cur.select(F.col(column).cast("double").alias("x")).where(is_finite("x"))
    n_distinct = vals.agg(F.count_distinct("x")).first()[0]
    if n_distinct < min_distinct:
        freq = vals.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
        return freq.select(
            (F.row_number().over(Window.orderBy("x")) - 1).cast("int").alias("bin"),
            F.col("x").alias("bin_lo"),
            F.col("x").alias("bin_hi"),
            F.col("n").cast("long").alias("n"),
        )
    lim = quantile_columns(vals, [], "x", {"lo": lower_q, "hi": upper_q}).first()
    lo, hi = float(lim["lo"]), float(lim["hi"])
    width = (hi - lo) / bins
    xc = clip("x", F.lit(lo), F.lit(hi))
    idx = F.lit(0) if width == 0 else F.least(F.floor((xc - lo) / width).cast("int"), F.lit(bins - 1))
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * width).alias("bin_lo"),
        (F.lit(lo) + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of the target per horizon, after clipping it to its overall p1/p99."""
    cur = current_train(spark, data_dir).where(F.col(spec.TARGET).isNotNull())
    lim = quantile_columns(cur.select(F.col(spec.TARGET).alias("x")), [], "x", {"lo": 0.01, "hi": 0.99}).first()
    clipped = cur.select(spec.HORIZON, clip(spec.TARGET, F.lit(lim["lo"]), F.lit(lim["hi"])).alias("x"))
    qs = quantile_columns(clipped, [spec.HORIZON], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    iqr = F.col("q3") - F.col("q1")
    fences = qs.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    stats = clipped.join(fences, spec.HORIZON).groupBy(spec.HORIZON).agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("whisker_hi"),
        F.count_if((F.col("x") < F.col("_lo")) | (F.col("x") > F.col("_hi"))).alias("n_outside"),
    )
    return fences.join(stats, spec.HORIZON).select(
        spec.HORIZON, "q1", "median", "q3", "whisker_lo", "whisker_hi", F.col("n_outside").cast("long").alias("n_outside")
    )


def normal_probplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample quantiles of the target against standard-normal order-statistic medians, with the fitted line.

    Ranks come from bucketed running counts of distinct values, so no task
    sorts the whole column; the normal quantile is a vectorised pandas UDF.
    """
    cur = current_train(spark, data_dir)
    vals = cur.select(F.col(spec.TARGET).alias("x")).where(is_finite("x")).withColumn("_g", F.lit(0))
    counts = vals.groupBy("_g", "x").agg(F.count(F.lit(1)).alias("_n"))
    cum, offsets = bucketed_cumulative(counts, ["_g"], "x", "_n")
    n = offsets.agg(F.sum("_tot")).first()[0] or 0
    ranks = cum.select("x", F.explode(F.sequence(F.col("_cum") - F.col("_n") + 1, F.col("_cum"))).alias("rank"))
    last = 0.5 ** (1.0 / n) if n else 0.5
    m = F.when(F.col("rank") == n, F.lit(last)).when(F.col("rank") == 1, F.lit(1.0 - last)).otherwise(
        (F.col("rank") - 0.3175) / (n + 0.365)
    )
    ship_package(spark)
    pts = ranks.select(F.col("rank").cast("long").alias("rank"), normal_ppf_udf(m).alias("theoretical"), F.col("x").alias("sample"))
    fit = pts.agg(
        F.regr_slope("sample", "theoretical").alias("slope"),
        F.regr_intercept("sample", "theoretical").alias("intercept"),
        F.try_divide(F.regr_sxy("sample", "theoretical"), F.sqrt(F.regr_sxx("sample", "theoretical") * F.regr_syy("sample", "theoretical"))).alias("r"),
    ).first()
    return pts.select(
        "rank", "theoretical", "sample",
        F.lit(fit["slope"]).cast("double").alias("slope"),
        F.lit(fit["intercept"]).cast("double").alias("intercept"),
        F.lit(fit["r"]).cast("double").alias("r"),
    )


def universe_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct entities per step and horizon (and per step over all horizons), with min/mean/max over steps."""
    cur = current_train(spark, data_dir)
    ent = F.struct(*spec.ENTITY)
    per_h = cur.groupBy(spec.TS, spec.HORIZON).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(ent).alias("n_entities"))
    per_t = cur.groupBy(spec.TS).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(ent).alias("n_entities")).withColumn(
        spec.HORIZON, F.lit(None).cast("int")
    )
    both = per_h.unionByName(per_t)
    w = Window.partitionBy(spec.HORIZON)
    return both.select(
        spec.TS,
        spec.HORIZON,
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_entities").cast("long").alias("n_entities"),
        F.min("n_rows").over(w).cast("long").alias("min_rows"),
        F.avg("n_rows").over(w).alias("mean_rows"),
        F.max("n_rows").over(w).cast("long").alias("max_rows"),
    )


def horizon_constancy(spark: SparkSession, data_dir: str, tol: float = 1e-10) -> DataFrame:
    """Label each feature 'shared' across horizons or 'horizon_specific', testing every entity and step."""
    cur = current_train(spark, data_dir)
    feats = spec.double_features(cur)
    # One wide row per entity and step; a row for each feature as well would repeat the keys in every one.
    groups = cur.groupBy(*spec.ENTITY, spec.TS).agg(*[F.count(f).alias(f"_k_{f}") for f in feats], *[F.stddev_pop(f).alias(f"_sd_{f}") for f in feats])
    tested = {f: F.col(f"_k_{f}") >= 2 for f in feats}
    counts = groups.agg(
        *[F.count_if(tested[f]).alias(f"_n_{f}") for f in feats], *[F.count_if(tested[f] & ~(F.col(f"_sd_{f}") < tol)).alias(f"_v_{f}") for f in feats]
    )
    per = explode_structs(counts, [], {f: {"n_groups": F.col(f"_n_{f}"), "n_varying": F.col(f"_v_{f}")} for f in feats})
    label = F.when(F.col("n_groups") == 0, F.lit(None).cast("string")).when(F.col("n_varying") == 0, "shared").otherwise("horizon_specific")
    return per.select("feature", label.alias("label"), F.col("n_groups").cast("long").alias("n_groups"), F.col("n_varying").cast("long").alias("n_varying"))


_INT_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def schema_downcast_plan(df: DataFrame) -> DataFrame:
    """(column, old_type, new_type): integers to 16 or 32 bits when their range fits strictly inside, doubles to float."""
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, _INT_TYPES)]
    rng = df.agg(*[F.min(c).alias(f"min_{c}") for c in ints], *[F.max(c).alias(f"max_{c}") for c in ints]).first() if ints else {}
    rows = []
    for f in df.schema.fields:
        old = f.dataType.simpleString().lower()
        new = old
        if isinstance(f.dataType, _INT_TYPES):
            lo, hi = rng[f"min_{f.name}"], rng[f"max_{f.name}"]
            if lo is not None and hi is not None:
                if -32768 < lo and hi < 32767:
                    new = "smallint"
                elif -(2**31) < lo and hi < 2**31 - 1:
                    new = "int"
        elif isinstance(f.dataType, T.DoubleType):
            new = "float"
        rows.append((f.name, old, new))
    return df.sparkSession.createDataFrame(rows, "column string, old_type string, new_type string")


def downcast(df: DataFrame) -> DataFrame:
    """Apply the downcast plan: a projection of casts."""
    plan = {r["column"]: r["new_type"] for r in schema_downcast_plan(df).collect()}
    return df.select(*[F.col(c).cast(plan[c]).alias(c) for c in df.columns])


def schema_downcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The downcast plan of the raw train deliveries."""
    return schema_downcast_plan(read_table(spark, data_dir, "panel_train"))


def short_series_flags(spark: SparkSession, data_dir: str, risky: int = 10, drop: int = 5) -> DataFrame:
    """Flag series with under `risky` train rows as risky and under `drop` as dropped."""
    cur = current_train(spark, data_dir)
    n = cur.groupBy(*spec.SERIES).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    return n.withColumn("status", F.when(F.col("n_rows") < drop, "drop").when(F.col("n_rows") < risky, "risky").otherwise("ok"))


def approx_target_bounds(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p1 and p99 of the target per horizon (rank error at most 1/accuracy of n), exact n."""
    cur = current_train(spark, data_dir).where(F.col(spec.TARGET).isNotNull())
    q = F.percentile_approx(spec.TARGET, [0.01, 0.99], accuracy)
    return cur.groupBy(spec.HORIZON).agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        spec.HORIZON, "n", F.col("_q")[0].alias("p1"), F.col("_q")[1].alias("p99")
    )


# ---------------------------------------------------------------- reference SQL

DUPLICATE_AUDIT_SQL = """
WITH r AS (SELECT *, count(*) AS c FROM panel_train GROUP BY ALL),
i AS (SELECT id, count(*) AS versions, sum(c) AS rows_, sum(c - 1) AS dups FROM r GROUP BY id)
SELECT sum(rows_)::BIGINT AS n_rows, count(*)::BIGINT AS n_ids, sum(dups)::BIGINT AS dup_rows,
       sum(rows_ - 1)::BIGINT AS dup_ids, count(*) FILTER (WHERE versions > 1)::BIGINT AS conflicting_ids FROM i
"""

SIGN_PROFILE_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
v AS (SELECT 'y_target' AS col, y_target AS x FROM cur UNION ALL SELECT 'weight', weight FROM cur),
s AS (SELECT * FROM (VALUES ('negative'), ('zero'), ('positive')) t(sign))
SELECT v.col AS "column", s.sign,
       count(*) FILTER (WHERE (s.sign = 'negative' AND x < 0) OR (s.sign = 'zero' AND x = 0) OR (s.sign = 'positive' AND x > 0)) AS n,
       n / count(x) AS share
FROM v, s GROUP BY ALL
"""

TARGET_BY_SEGMENT_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
v AS (SELECT 'horizon' AS "by", horizon::VARCHAR AS value, y_target AS x FROM cur WHERE y_target IS NOT NULL
      UNION ALL SELECT 'sub_category', sub_category, y_target FROM cur WHERE y_target IS NOT NULL)
SELECT "by", value, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.99) AS p99
FROM v GROUP BY "by", value
"""

UNIVERSE_SIZE_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
a AS (SELECT ts_index, horizon, count(*) AS n_rows, count(DISTINCT (code, sub_code, sub_category)) AS n_entities
      FROM cur GROUP BY GROUPING SETS ((ts_index, horizon), (ts_index)))
SELECT ts_index, horizon, n_rows, n_entities,
       min(n_rows) OVER (PARTITION BY horizon) AS min_rows, avg(n_rows) OVER (PARTITION BY horizon) AS mean_rows,
       max(n_rows) OVER (PARTITION BY horizon) AS max_rows
FROM a
"""

SHORT_SERIES_FLAGS_SQL = f"""
WITH {CURRENT_TRAIN_SQL}
SELECT code, sub_code, sub_category, horizon, count(*) AS n_rows,
       CASE WHEN count(*) < 5 THEN 'drop' WHEN count(*) < 10 THEN 'risky' ELSE 'ok' END AS status
FROM cur GROUP BY ALL
"""

WEIGHT_TARGET_QUANTILES_SQL = f"""
WITH {CURRENT_TRAIN_SQL},
w AS (SELECT [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99] AS qs,
             quantile_cont(weight, [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS vs FROM cur),
y AS (SELECT [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9] AS qs,
             quantile_cont(y_target, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS vs FROM cur)
SELECT 'weight' AS "column", unnest(qs)::DOUBLE AS q, unnest(vs) AS value FROM w
UNION ALL
SELECT 'y_target', unnest(qs)::DOUBLE, unnest(vs) FROM y
"""
