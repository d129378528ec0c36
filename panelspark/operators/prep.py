"""Fitted cleaning and encoding transforms.

Each transform fits small state tables with distributed aggregates
(vocabularies, medians, clip bounds, per-horizon moments) and applies them
with lookup joins or projections.  State is saved as Parquet tables plus a
JSON parameter file, so a later run restores it unchanged instead of
refitting on new data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import spec
from panelspark.functions.stats import clip, finite_or_zero
from panelspark.operators.joins import bounded_broadcast
from panelspark.operators.quantiles import column_quantiles
from panelspark.operators.ranking import quantile_columns
from panelspark.operators.reshape import long, long_text

# Default cleaning configuration: six noise signals and three redundant ones
# are dropped; the listed high-gap signals get a missing flag; these key
# columns are label-encoded.
FEATURES_TO_DROP = [
    "feature_b", "feature_c", "feature_d", "feature_e", "feature_f", "feature_g",
    "feature_bo", "feature_af", "feature_cd",
]
HIGH_MISSING_FEATURES = ["feature_at", "feature_by", "feature_ay", "feature_ce", "feature_cf"]
# Groups whose medians, one for each feature, are sent whole to every executor.
MAX_BROADCAST_GROUPS = 50_000
CATEGORY_COLUMNS = ["code", "sub_code", "sub_category", "horizon", "feature_a"]


@dataclass
class FittedState:
    """Named state tables plus JSON parameters, saved and restored together."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    params: dict = field(default_factory=dict)

    def save(self, path: str) -> "FittedState":
        spark = next(iter(self.tables.values())).sparkSession if self.tables else None
        for name, df in self.tables.items():
            df.write.mode("overwrite").parquet(f"{path}/{name}")
        if spark is not None:
            spark.createDataFrame([(json.dumps(self.params),)], "params string").coalesce(1).write.mode("overwrite").text(f"{path}/_params")
        return FittedState.load(spark, path, list(self.tables))

    @staticmethod
    def load(spark: SparkSession, path: str, names: list[str]) -> "FittedState":
        tables = {n: spark.read.parquet(f"{path}/{n}") for n in names}
        return FittedState(tables, json.loads(spark.read.text(f"{path}/_params").first()[0]))


# ---------------------------------------------------------------- vocabularies


def fit_vocabulary(df: DataFrame, columns: list[str], string_order: bool = False) -> DataFrame:
    """(column, value, pos): 0-based position of each distinct non-NULL value.

    Values sort in the column's own type (numbers as numbers), or as text when
    `string_order` is set (so horizons sort 1, 10, 25, 3).  A vocabulary is
    bounded by the column's cardinality, so its positional window is small.
    """
    parts = []
    for c in columns:
        d = df.select(F.col(c).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        key = F.col("_v").cast("string") if string_order else F.col("_v")
        d = d.select(F.lit(c).alias("column"), F.col("_v").cast("string").alias("value"), (F.row_number().over(Window.orderBy(key)) - 1).cast("int").alias("pos"))
        parts.append(d)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_long(df: DataFrame, vocab: DataFrame, columns: list[str], key: str = spec.ID) -> DataFrame:
    """(key, column, value, pos) for every row and column; pos NULL when unseen or NULL."""
    lg = long_text(df, [key], columns)
    return lg.join(vocab, ["column", "value"], "left")


# ---------------------------------------------------------------- medians


def columns_with_gaps(df: DataFrame, features: list[str]) -> list[str]:
    """Features with at least one NULL (one aggregate; the answer is feature-sized)."""
    if not features:
        return []
    row = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in features]).first()
    return [f for f in features if row[f] > 0]


def fit_group_medians(df: DataFrame, features: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """(feature, code, sub_category, median, n_values) per present group, plus an overall row with NULL keys.

    `df` is read several times, so it should be cheap to read.
    """
    group_cols = list(group_cols or [spec.CODE, spec.SUB_CATEGORY])
    rows = df.select(*group_cols, *[F.col(f).cast("double").alias(f) for f in features])

    def medians(by: list[str]) -> DataFrame:
        counts = rows.groupBy(*by).agg(*[F.count(f).alias(f) for f in features]).unpivot(by, features, "feature", "n_values")
        found = column_quantiles(rows, by, features, [0.5], "feature").select(*by, "feature", F.col("value").alias("median"))
        keys = [F.col(g) if g in by else F.lit(None).cast(df.schema[g].dataType).alias(g) for g in group_cols]
        return counts.join(found, [*by, "feature"], "left").select("feature", *keys, "median", F.col("n_values").cast("long").alias("n_values"))

    if not features:
        schema = ", ".join(f"{g} {df.schema[g].dataType.simpleString()}" for g in group_cols)
        return df.sparkSession.createDataFrame([], f"feature string, {schema}, median double, n_values long")
    return medians(group_cols).unionByName(medians([]))


def impute_long(df: DataFrame, medians: DataFrame, features: list[str], group_cols: list[str] | None = None, key: str = spec.ID) -> DataFrame:
    """(key, feature, value): the value, else its group's median, else the overall median, else 0."""
    group_cols = list(group_cols or [spec.CODE, spec.SUB_CATEGORY])
    wide = df.select(key, *group_cols, *[F.col(f).cast("double").alias(f) for f in features])
    return long(impute_wide(wide, medians, features, group_cols), [key], features, value="value")


def impute_wide(df: DataFrame, medians: DataFrame, features: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """Fill gaps of wide rows in one join: medians pivoted to one column per feature."""
    group_cols = list(group_cols or [spec.CODE, spec.SUB_CATEGORY])
    feats = [f for f in features if f in df.columns]
    if not feats:
        return df
    grp = medians.where(F.col(group_cols[0]).isNotNull()).groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("feature") == f, F.col("median"))).alias(f"_gm_{f}") for f in feats]
    )
    ovr = {r["feature"]: r["median"] for r in medians.where(F.col(group_cols[0]).isNull()).collect()}
    out = df.join(bounded_broadcast(grp, max_rows=MAX_BROADCAST_GROUPS), group_cols, "left")
    fills = {f: F.coalesce(F.col(f), F.col(f"_gm_{f}"), F.lit(ovr.get(f)).cast("double"), F.lit(0.0)) for f in feats}
    return out.withColumns(fills).drop(*[f"_gm_{f}" for f in feats])


# ---------------------------------------------------------------- target state


def fit_target_state(df: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """(horizon, clip_lo, clip_hi, target_mean, target_std, n_rows): overall clip bounds, per-horizon moments of the clipped target."""
    y = df.where(F.col(spec.TARGET).isNotNull()).select(spec.HORIZON, spec.TARGET)
    b = quantile_columns(y.select(F.col(spec.TARGET).alias("x")), [], "x", {"clip_lo": lower, "clip_hi": upper}).first()
    lo, hi = b["clip_lo"], b["clip_hi"]
    clipped = clip(spec.TARGET, F.lit(lo), F.lit(hi))
    return y.groupBy(spec.HORIZON).agg(
        F.avg(clipped).alias("target_mean"), F.stddev_samp(clipped).alias("target_std"), F.count(F.lit(1)).cast("long").alias("n_rows")
    ).select(spec.HORIZON, F.lit(lo).cast("double").alias("clip_lo"), F.lit(hi).cast("double").alias("clip_hi"), "target_mean", "target_std", "n_rows")


def apply_target_state(df: DataFrame, state: DataFrame) -> DataFrame:
    """Add y_target_clipped and y_target_hnorm (NULL for an unknown horizon or a zero/NULL std)."""
    b = state.select("clip_lo", "clip_hi").first()
    lo, hi = (b["clip_lo"], b["clip_hi"]) if b else (None, None)
    out = df.withColumn("y_target_clipped", clip(spec.TARGET, F.lit(lo).cast("double"), F.lit(hi).cast("double")))
    out = out.join(state.select(spec.HORIZON, F.col("target_mean").alias("_m"), F.col("target_std").alias("_s")), spec.HORIZON, "left")
    hnorm = F.when(F.col("_s").isNotNull() & (F.col("_s") != 0), (F.col("y_target_clipped") - F.col("_m")) / F.col("_s"))
    return out.withColumn("y_target_hnorm", hnorm).drop("_m", "_s")


# ---------------------------------------------------------------- dense-model input


def fit_zscore(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature, mean, std) over zero-filled values; a std of 0 becomes 1."""
    filled = df.select(*[finite_or_zero(f).alias(f) for f in features])
    lg = filled.unpivot([], features, "feature", "x")
    st = lg.groupBy("feature").agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    return st.withColumn("std", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def zscore_long(df: DataFrame, stats: DataFrame, features: list[str], key: str = spec.ID) -> DataFrame:
    filled = df.select(key, *[finite_or_zero(f).alias(f) for f in features])
    lg = filled.unpivot([key], features, "feature", "x")
    j = lg.join(stats, "feature", "left")
    return j.select(key, "feature", F.coalesce((F.col("x") - F.col("mean")) / F.col("std"), F.lit(0.0)).alias("value"))


# ---------------------------------------------------------------- expanding target encoding


def expanding_encoding_tables(df: DataFrame, cat: str = spec.SUB_CATEGORY, lam: float = 50.0) -> tuple[DataFrame, DataFrame]:
    """Smoothed target mean of each (category, step) from strictly earlier steps, and the final state.

    Targets are first summed per (category, step) and per step, so the
    running windows run on those small tables, never on raw rows.  Returns
    (per (cat, ts_index) encoded value, final per-category state with the
    final overall mean).
    """
    y = F.col(spec.TARGET)
    per_cs = df.groupBy(cat, spec.TS).agg(F.count(y).alias("_c"), F.sum(y).alias("_s"))
    per_t = df.groupBy(spec.TS).agg(F.count(y).alias("_tc"), F.sum(y).alias("_ts"))
    before_c = Window.partitionBy(cat).orderBy(spec.TS).rowsBetween(Window.unboundedPreceding, -1)
    before_t = Window.orderBy(spec.TS).rowsBetween(Window.unboundedPreceding, -1)
    cs = per_cs.withColumns({"n": F.coalesce(F.sum("_c").over(before_c), F.lit(0)), "s": F.coalesce(F.sum("_s").over(before_c), F.lit(0.0))})
    # one row per step: the global running window runs on a table bounded by the time span
    ts = per_t.withColumns({"tn": F.coalesce(F.sum("_tc").over(before_t), F.lit(0)), "tsum": F.coalesce(F.sum("_ts").over(before_t), F.lit(0.0))})
    j = cs.join(ts.select(spec.TS, "tn", "tsum"), spec.TS)
    g = F.when(F.col("tn") > 0, F.col("tsum") / F.col("tn")).otherwise(F.lit(0.0))
    m = F.col("s") / F.col("n")
    k = F.col("n") / (F.col("n") + lam)
    enc = j.select(cat, spec.TS, F.when(F.col("n") > 0, k * m + (1 - k) * g).otherwise(g).alias("encoded"))
    final = per_cs.groupBy(cat).agg(F.sum("_c").alias("n"), F.sum("_s").alias("s"))
    tot = per_t.agg(F.sum("_tc").alias("tn"), F.sum("_ts").alias("tsum")).first()
    g_final = (tot["tsum"] / tot["tn"]) if tot and tot["tn"] else 0.0
    kf = F.col("n") / (F.col("n") + lam)
    final = final.select(
        cat,
        F.when(F.col("n") > 0, kf * (F.col("s") / F.col("n")) + (1 - kf) * F.lit(g_final)).otherwise(F.lit(g_final)).alias("encoded"),
    ).withColumn("_final_mean", F.lit(g_final))
    return enc, final
