"""Distributed ranks, running totals and exact quantiles.

For ranks and running totals, a window partitioned only by a feature (or by nothing) sends a whole column
to one task.  The helpers avoid that: values are first counted per distinct
value (a partial aggregate that also collapses ties), the distinct values of
each group are cut into ordered buckets at approximate quantile boundaries,
running sums are taken inside each bucket, and bucket offsets come from a
small table of bucket totals.  Every task then holds one bucket, whatever the
size of the group.

Within small groups (one cross-section, one series) a plain window is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.quantiles import column_quantiles
from panelspark.session import checkpoint_dir, stored

_G = "_grp"


def _with_group(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_G, F.lit(0)), [_G]


def _bucket_bounds(vals: DataFrame, by: list[str], order: str, buckets: int) -> DataFrame:
    """Per group, `buckets - 1` ordered cut points of `order`, fixed once.

    The bounds only balance the work, so a coarse sketch suffices.  But the
    sketch depends on the order its input arrives in, and the bucket of a
    value is read by two branches of the plan (running sums and bucket
    totals), so the bounds are checkpointed: both branches then see the same
    cut points, also when a lost task is recomputed.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = vals.groupBy(*by).agg(F.percentile_approx(order, probs, 20 * buckets).alias("_bounds"))
    checkpoint_dir(vals.sparkSession)
    return bounds.checkpoint(eager=True)


def bucketed_cumulative(
    vals: DataFrame, by: list[str], order: str, weight: str, buckets: int = 32
) -> tuple[DataFrame, DataFrame]:
    """Running sum of `weight` in `order` within each `by` group, computed bucket-wise.

    `vals` must have one row per (by, order) value.  Returns
    (rows with `_bucket`, `_cum` = inclusive running sum, and
     bucket table with `_bucket`, `_off` = sum before the bucket, `_tot`).
    """
    bounds = _bucket_bounds(vals, by, order, buckets)
    v = vals.join(bounds, by, "left").withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(order)))
    ).drop("_bounds")
    within = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    v = v.withColumn("_incl", F.sum(weight).over(within))
    totals = v.groupBy(*by, "_bucket").agg(F.sum(weight).alias("_tot"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    out = v.join(offsets.select(*by, "_bucket", "_off"), [*by, "_bucket"]).withColumn(
        "_cum", F.col("_off") + F.col("_incl")
    ).drop("_incl", "_off")
    return out, offsets


def bucketed_cumulative_multi(
    vals: DataFrame, by: list[str], order: str, weights: list[str], buckets: int = 32
) -> tuple[DataFrame, DataFrame]:
    """Like `bucketed_cumulative` for several weight columns: adds `_cum_<w>` per weight,
    and returns per-group totals `_tot_<w>`."""
    bounds = _bucket_bounds(vals, by, order, buckets)
    v = vals.join(bounds, by, "left").withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(order)))
    ).drop("_bounds")
    within = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    v = v.withColumns({f"_incl_{w}": F.sum(w).over(within) for w in weights})
    totals = v.groupBy(*by, "_bucket").agg(*[F.sum(w).alias(f"_btot_{w}") for w in weights])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumns({f"_off_{w}": F.coalesce(F.sum(f"_btot_{w}").over(before), F.lit(0)) for w in weights})
    out = v.join(offsets.select(*by, "_bucket", *[f"_off_{w}" for w in weights]), [*by, "_bucket"])
    out = out.withColumns({f"_cum_{w}": F.col(f"_off_{w}") + F.col(f"_incl_{w}") for w in weights})
    out = out.drop(*[f"_incl_{w}" for w in weights], *[f"_off_{w}" for w in weights])
    group_totals = totals.groupBy(*by).agg(*[F.sum(f"_btot_{w}").alias(f"_tot_{w}") for w in weights])
    return out, group_totals


def spearman(df: DataFrame, by: list[str], x: str, y: str) -> DataFrame:
    """Spearman correlation per group over complete pairs: Pearson of average ranks,
    ranked after incomplete pairs are removed.  Returns (by..., n, rho); rho NULL
    for fewer than 2 pairs or a constant side.

    Both sides are ranked in one bucketed pass: the values are stacked with a
    side tag, so a single set of counts, bucket bounds and running sums serves
    x and y.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, F.col(x).alias("_x"), F.col(y).alias("_y"))
    pairs, keys = _with_group(pairs, by)
    stacked = pairs.select(*keys, F.inline(F.array(
        F.struct(F.lit("x").alias("_side"), F.col("_x").alias("_v")),
        F.struct(F.lit("y").alias("_side"), F.col("_y").alias("_v")),
    )))
    counts = stacked.groupBy(*keys, "_side", "_v").agg(F.count(F.lit(1)).alias("_n"))
    cum, _ = bucketed_cumulative(counts, [*keys, "_side"], "_v", "_n")
    ranks = cum.select(*keys, "_side", "_v", (F.col("_cum") - (F.col("_n") - 1) / 2.0).alias("_r"))
    rx = ranks.where(F.col("_side") == "x").select(*keys, F.col("_v").alias("_x"), F.col("_r").alias("_rx"))
    ry = ranks.where(F.col("_side") == "y").select(*keys, F.col("_v").alias("_y"), F.col("_r").alias("_ry"))
    r = pairs.join(rx, [*keys, "_x"]).join(ry, [*keys, "_y"])
    agg = [F.count(F.lit(1)).alias("n"), F.regr_sxy("_ry", "_rx").alias("_sxy"), F.regr_sxx("_ry", "_rx").alias("_sxx"), F.regr_syy("_ry", "_rx").alias("_syy")]
    g = r.groupBy(*keys).agg(*agg)
    rho = F.when((F.col("n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    out = g.select(*keys, F.col("n").cast("long").alias("n"), rho.alias("rho"))
    return out.drop(_G) if not by else out


def rank_global(df: DataFrame, by: list[str], value: str, out: str) -> DataFrame:
    """Add `out`: the average rank (1-based, ties share their mean position) of
    `value` within each `by` group; NULL values get NULL.  Safe for huge groups."""
    src, keys = _with_group(df, by)
    counts = src.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    cum, _ = bucketed_cumulative(counts, keys, value, "_n")
    ranks = cum.select(*keys, value, (F.col("_cum") - (F.col("_n") - 1) / 2.0).alias(out))
    joined = src.join(ranks, [*keys, value], "left")
    return joined.drop(_G) if not by else joined


def rank_in_groups(df: DataFrame, by: list[str], value: str, out: str) -> DataFrame:
    """Average rank of `value` within small groups (a window per group)."""
    w = Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_last())
    avg_rank = (F.rank().over(w) + F.count(value).over(w)) / 2.0
    return df.withColumn(out, F.when(F.col(value).isNotNull(), avg_rank))


def pct_rank_in_groups(df: DataFrame, by: list[str], value: str, out: str) -> DataFrame:
    """Average rank divided by the non-NULL count of the group: ranks in (0, 1]."""
    w = Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_last())
    whole = Window.partitionBy(*by)
    avg_rank = (F.rank().over(w) + F.count(value).over(w)) / 2.0
    return df.withColumn(out, F.when(F.col(value).isNotNull(), avg_rank / F.count(value).over(whole)))


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles of `value` per `by` group, interpolated at position q*(n-1).

    Returns one row per group and q: (by..., q, n, value).  NULL values are
    ignored.  No task ever sorts more than the values around one quantile.
    """
    # Groups may be named like a column of the result.
    keys = {c: f"_by_{c}" for c in by}
    # The rows are read several times and may be costly to derive.
    rows = stored(df.select(*by, value).where(F.col(value).isNotNull()), "quantile_values")
    return column_quantiles(rows.withColumnsRenamed(keys), list(keys.values()), [value], probs).select(*[F.col(k).alias(c) for c, k in keys.items()], "q", "n", F.col("value").alias(value))


def quantile_columns(df: DataFrame, by: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles as named columns: one row per group."""
    q = exact_quantiles(df, by, value, list(probs.values()))
    aggs = [F.max(F.when(F.col("q") == float(p), F.col(value))).alias(name) for name, p in probs.items()]
    if by:
        return q.groupBy(*by).agg(F.max("n").alias("n"), *aggs)
    return q.agg(F.max("n").alias("n"), *aggs)


def positions_in_order(df: DataFrame, by: list[str], order: list[str], out: str = "pos") -> DataFrame:
    """0-based row position within each `by` group in `order`, for large groups.

    Rows are bucketed by the first order column (for example the time step);
    the count of rows in earlier values comes from a small table of counts per
    value, and the row number inside one value is a window over that value only.
    """
    first, rest = order[0], order[1:]
    counts = df.groupBy(*by, first).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*by, first).orderBy(*rest) if rest else Window.partitionBy(*by, first).orderBy(first)
    return (
        df.withColumn("_rn", F.row_number().over(inner))
        .join(offs, [*by, first])
        .withColumn(out, F.col("_off") + F.col("_rn") - 1)
        .drop("_rn", "_off")
    )
