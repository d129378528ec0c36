"""Time splits, fold tables and scoring metrics.

Splits work on *steps*: positions 0..N-1 in the sorted distinct ts_index
values.  The step table is one row per time step, so fold bounds are
computed from N alone and rows are matched to folds by a range join against
a fold table of a handful of rows.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.functions.stats import col, skill_from_sums
from panelspark.operators.joins import bounded_broadcast
from panelspark.operators.ranking import positions_in_order, rank_in_groups


# ---------------------------------------------------------------- metrics


def skill_table(df: DataFrame, by: list[str], y: str = spec.TARGET, p: str = "prediction", w: str = spec.WEIGHT) -> DataFrame:
    """Weighted skill sqrt(1 - clip(S/D, 0, 1)) per group, with the additive sums S and D and n."""
    yc, pc, wc = col(y), col(p), col(w)
    agg = [
        F.count(F.lit(1)).alias("n"),
        F.sum(wc * (yc - pc) * (yc - pc)).alias("s"),
        F.sum(wc * yc * yc).alias("d"),
    ]
    g = df.groupBy(*by).agg(*agg) if by else df.agg(*agg)
    return g.withColumn("skill", skill_from_sums("s", "d"))


def skill_rollup(df: DataFrame, segment: list[str], y: str = spec.TARGET, p: str = "prediction", w: str = spec.WEIGHT) -> DataFrame:
    """Skill per segment plus a pooled row with the segment keys NULL.

    The sums are additive, so the pooled row is folded from the small
    per-segment table instead of a second pass over the rows.
    """
    seg = skill_table(df, segment, y, p, w)
    pooled = seg.agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("d").alias("d"))
    pooled = pooled.select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in segment], "n", "s", "d")
    pooled = pooled.where(F.col("n").isNotNull()).withColumn("skill", skill_from_sums("s", "d"))
    return seg.unionByName(pooled)


def weighted_rmse(y: str = spec.TARGET, p: str = "prediction", w: str = spec.WEIGHT):
    """sqrt(sum w (y-p)^2 / sum w); NULL when the weights sum to 0."""
    yc, pc, wc = col(y), col(p), col(w)
    return F.sqrt(F.try_divide(F.sum(wc * (yc - pc) * (yc - pc)), F.sum(wc)))


def spearman_per_step_pct(df: DataFrame, by: list[str], y: str = spec.TARGET, p: str = "prediction", step: str = spec.TS) -> DataFrame:
    """100 x mean over steps of the Spearman correlation of p with y within the step.

    Steps with fewer than 3 rows or an undefined correlation are skipped;
    0 when none remain.  A cross-section is a small group, so ranks are windows.
    """
    base = df.where(col(y).isNotNull() & col(p).isNotNull())
    r = rank_in_groups(base, [*by, step], y, "_ry")
    r = rank_in_groups(r, [*by, step], p, "_rp")
    per = r.groupBy(*by, step).agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_sxy("_ry", "_rp").alias("_sxy"),
        F.regr_sxx("_ry", "_rp").alias("_sxx"),
        F.regr_syy("_ry", "_rp").alias("_syy"),
    )
    rho = F.when((F.col("_n") >= 3) & (F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    per = per.withColumn("_rho", rho)
    agg = F.coalesce(F.avg("_rho"), F.lit(0.0)) * 100.0
    return per.groupBy(*by).agg(agg.alias("spearman_pct")) if by else per.agg(agg.alias("spearman_pct"))


# ---------------------------------------------------------------- splits

VALIDATION_SHARE = 0.12


def part_tables(rows: DataFrame, share: float = VALIDATION_SHARE) -> tuple[DataFrame, DataFrame]:
    """The parts of `inner_parts` as two small tables: (horizon, ts_index, part), and (id, part) for horizons with under three steps."""
    steps = rows.groupBy(spec.HORIZON, spec.TS).count()
    ordered = positions_in_order(steps, [spec.HORIZON], [spec.TS])
    n = ordered.groupBy(spec.HORIZON).agg(F.count(F.lit(1)).alias("n_steps"), F.sum("count").alias("n_rows"))
    k = F.ceil(F.round(F.col("n_steps") * share, 9))
    k = F.when(k >= F.col("n_steps"), F.greatest(F.lit(1), F.floor(F.col("n_steps") / 5))).otherwise(k)
    marked = ordered.join(n, spec.HORIZON).select(
        spec.HORIZON, spec.TS, "n_steps", "n_rows", F.when(F.col("pos") >= F.col("n_steps") - k, "validation").otherwise("fit").alias("part")
    ).cache()
    n_marked = marked.count()
    short = rows.select(spec.ID, spec.HORIZON, spec.TS).join(bounded_broadcast(marked.where("n_steps < 3"), n_marked), [spec.HORIZON, spec.TS])
    few = positions_in_order(short, [spec.HORIZON], [spec.TS, spec.ID])
    last = F.greatest(F.lit(1), F.least(F.ceil(F.round(F.col("n_rows") * 0.1, 9)), F.col("n_rows") - 1))
    few = few.select(spec.ID, F.when(F.col("pos") >= F.col("n_rows") - last, "validation").otherwise("fit").alias("part"))
    return bounded_broadcast(marked.where("n_steps >= 3").select(spec.HORIZON, spec.TS, "part"), n_marked), few


def inner_parts(rows: DataFrame, share: float = VALIDATION_SHARE) -> DataFrame:
    """(id, part): within each horizon the last `share` of steps is 'validation', what comes before is 'fit'.

    If that leaves no step to fit on, a fifth of the steps is taken.  With
    fewer than three steps the last tenth of the rows is, by step and id.
    """
    steps, few = part_tables(rows, share)
    return rows.select(spec.ID, spec.HORIZON, spec.TS).join(steps, [spec.HORIZON, spec.TS]).select(spec.ID, "part").unionByName(few)


def threshold_label(threshold: int, fit: str = "fit", holdout: str = "holdout"):
    return F.when(F.col(spec.TS) <= threshold, F.lit(fit)).otherwise(F.lit(holdout))


def fraction_split_bounds(n_steps: int, fraction: float = 0.8, gap: int = 25) -> tuple[int, int]:
    """(first eval position, train end position exclusive) of the fraction split with a gap."""
    train_end = int(n_steps * fraction)
    eval_start = train_end + gap
    if eval_start >= n_steps:
        eval_start = train_end
    return train_end, eval_start


@dataclass(frozen=True)
class Fold:
    fold: int
    train_lo: int
    train_hi: int
    val_lo: int
    val_hi: int


def group_time_folds_positions(
    n_steps: int,
    test_size: int = 180,
    n_splits: int = 5,
    gap: int = 5,
    shift: int | None = None,
    window: str = "expanding",
    train_size: int = 1000,
    max_horizon: int = max(spec.HORIZONS),
) -> list[Fold]:
    """Walk-forward folds over step positions (inclusive bounds); folds with an empty side are left out."""
    shift = test_size if shift is None else shift
    if gap < max_horizon:
        warnings.warn(f"embargo of {gap} steps is shorter than the largest horizon ({max_horizon})", stacklevel=2)
    folds = []
    for i in range(n_splits):
        val_hi = n_steps - 1 - (n_splits - 1 - i) * shift
        val_lo = max(0, val_hi - test_size + 1)
        train_hi = val_lo - gap - 1
        train_lo = 0 if window == "expanding" else max(0, train_hi - train_size + 1)
        if val_hi < 0 or val_hi < val_lo or train_hi < 0 or train_hi < train_lo:
            continue
        folds.append(Fold(i, train_lo, train_hi, val_lo, val_hi))
    return folds


def purged_folds_positions(n_steps: int, n_splits: int = 5, gap: int = 31, max_train_size: int | None = None) -> list[Fold]:
    """Purged folds: equal blocks, train before each block, test after the embargo gap."""
    f = n_steps // (n_splits + 1)
    folds = []
    for i in range(n_splits):
        e = f * (i + 1)
        lo = 0 if max_train_size is None else max(0, e - max_train_size)
        t0, t1 = e + gap, min(e + gap + f, n_steps)
        if t0 >= n_steps or e <= lo or t1 <= t0:
            continue
        folds.append(Fold(i, lo, e - 1, t0, t1 - 1))
    return folds


def fold_table(spark: SparkSession, steps: DataFrame, folds: list[Fold]) -> DataFrame:
    """Fold bounds in ts_index units: (fold, train_lo, train_hi, val_lo, val_hi).

    Positions are translated through the step table (one row per step).
    """
    pos_rows = [(f.fold, f.train_lo, f.train_hi, f.val_lo, f.val_hi) for f in folds]
    fdf = spark.createDataFrame(pos_rows, "fold int, p_tlo int, p_thi int, p_vlo int, p_vhi int")
    st = steps.select(F.col("pos").cast("int").alias("pos"), F.col(spec.TS).cast("int").alias("ts"))
    out = fdf
    for p, name in (("p_tlo", "train_lo"), ("p_thi", "train_hi"), ("p_vlo", "val_lo"), ("p_vhi", "val_hi")):
        # the fold side (one row per fold) is the one sent to every task, not the step table
        out = st.withColumnsRenamed({"pos": p, "ts": name}).join(F.broadcast(out), p, "right")
    return out.select("fold", "train_lo", "train_hi", "val_lo", "val_hi")


def rows_in_folds(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """Tag rows with (fold, side) by a range join to the small fold table; a row may sit in several folds."""
    f = F.broadcast(folds)
    ts = F.col(spec.TS)
    train = rows.join(f, (ts >= F.col("train_lo")) & (ts <= F.col("train_hi"))).withColumn("side", F.lit("train"))
    val = rows.join(f, (ts >= F.col("val_lo")) & (ts <= F.col("val_hi"))).withColumn("side", F.lit("val"))
    return train.unionByName(val)
