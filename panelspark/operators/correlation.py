"""Pairwise-complete correlation matrices of many features in one data pass.

With F features there are F(F-1)/2 pairs, too many for one generated
aggregate.  Each Arrow batch instead contributes, per group, the masked
moment matrices (counts MᵀM, sums XᵀM, squares (X²)ᵀM and products XᵀX of
the zero-filled, centred values).  Spark sums those small partial matrices
by (group, i, j), so the only shuffle carries F² numbers per group and
partition.  Values are centred by the global mean first, which keeps the
one-pass formulas accurate.  Non-finite values count as missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.stats import finite_or_null
from panelspark.session import ship_package


def _partial_schema(group_cols: list[tuple[str, T.DataType]]) -> T.StructType:
    fields = [T.StructField(n, t, True) for n, t in group_cols]
    fields += [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType())]
    fields += [T.StructField(c, T.DoubleType()) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    return T.StructType(fields)


def pairwise_moments(df: DataFrame, features: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """Summed pairwise moments per (group, i, j) with i < j (indexes into `features`)."""
    group_cols = list(group_cols or [])
    sel = df.select(*group_cols, *[finite_or_null(f).cast("double").alias(f) for f in features])
    means = sel.agg(*[F.avg(f).alias(f) for f in features]).first()
    mu = np.array([0.0 if means[f] is None else float(means[f]) for f in features])
    gtypes = [(g, sel.schema[g].dataType) for g in group_cols]
    k = len(features)
    iu, ju = np.triu_indices(k, 1)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            groups = pdf.groupby(group_cols, dropna=False, sort=False) if group_cols else [((), pdf)]
            for key, g in groups:
                key = key if isinstance(key, tuple) else (key,)
                x = g[features].to_numpy(dtype=float) - mu
                m = ~np.isnan(x)
                x0 = np.where(m, x, 0.0)
                mf = m.astype(float)
                parts = (mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0)
                if key in acc:
                    acc[key] = tuple(a + b for a, b in zip(acc[key], parts))
                else:
                    acc[key] = parts
        for key, (n, sx, sxx, sxy) in acc.items():
            out = pd.DataFrame(
                {
                    "i": iu.astype("int32"),
                    "j": ju.astype("int32"),
                    "n": n[iu, ju],
                    "sx": sx[iu, ju],
                    "sy": sx[ju, iu],
                    "sxx": sxx[iu, ju],
                    "syy": sxx[ju, iu],
                    "sxy": sxy[iu, ju],
                }
            )
            for name, val in zip(group_cols, key):
                out.insert(0, name, val)
            yield out[[*group_cols, "i", "j", "n", "sx", "sy", "sxx", "syy", "sxy"]]

    ship_package(sel.sparkSession)
    parts = sel.mapInPandas(partial, _partial_schema(gtypes))
    return parts.groupBy(*group_cols, "i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    )


def pairwise_corr(df: DataFrame, features: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """Pearson r for every unordered feature pair over pairwise-complete finite rows.

    Returns (group..., feature_1, feature_2, n_pairs, corr) with feature_1
    before feature_2 in `features` order.  corr is NULL for fewer than two
    pairs or a constant side.
    """
    group_cols = list(group_cols or [])
    mom = pairwise_moments(df, features, group_cols)
    names = F.array(*[F.lit(f) for f in features])
    n = F.col("n")
    cov = F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), n)
    vx = F.col("sxx") - F.try_divide(F.col("sx") * F.col("sx"), n)
    vy = F.col("syy") - F.try_divide(F.col("sy") * F.col("sy"), n)
    ok = (n >= 2) & (vx > 1e-12 * F.col("sxx")) & (vy > 1e-12 * F.col("syy")) & (vx > 0) & (vy > 0)
    r = F.when(ok, cov / F.sqrt(vx * vy))
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    return mom.select(
        *group_cols,
        F.element_at(names, F.col("i") + 1).alias("feature_1"),
        F.element_at(names, F.col("j") + 1).alias("feature_2"),
        n.cast("long").alias("n_pairs"),
        r.alias("corr"),
    )


def pair_moments(df: DataFrame, by: list[str], features: list[str], target: str, weight: str) -> DataFrame:
    """Per group and feature, over the pairs finite in both feature and target: count and centred sums of squares and products.

    n, xx, yy, xy are unweighted; wn, w_sum, w_xx, w_yy, w_xy are weighted and
    leave out pairs whose weight is NULL.  Each Arrow batch is centred by its
    own means, so weights of very different size lose no precision.
    """
    sel = df.select(*by, *[F.col(c).cast("double").alias(a) for a, c in (("_y", target), ("_w", weight))], *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
    names = ("n", "sum", "ax", "ay", "x", "y", "xx", "yy", "xy")
    out = [f"{side}_{c}" for side in "uw" for c in names]
    schema = T.StructType([*(sel.schema[c] for c in by), T.StructField("_f", T.IntegerType()), *(T.StructField(c, T.DoubleType()) for c in out)])

    def sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> list[np.ndarray]:
        """Weighted sums of a batch around its means `ax` and `ay`; `w` is NaN where a pair is left out."""
        used = ~np.isnan(w)
        w = np.where(used, w, 0.0)
        total = w.sum(0)
        scale = np.where(total == 0, 1.0, total)
        ax, ay = (w * x).sum(0) / scale, (w * y).sum(0) / scale
        dx, dy = x - ax, y - ay
        return [used.sum(0), total, ax, ay, (w * dx).sum(0), (w * dy).sum(0), (w * dx * dx).sum(0), (w * dy * dy).sum(0), (w * dx * dy).sum(0)]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for key, g in pdf.groupby(by, dropna=False, sort=False):
                y, w, x = g["_y"].to_numpy()[:, None], g["_w"].to_numpy()[:, None], g.iloc[:, len(by) + 2 :].to_numpy(dtype=float)
                pair = np.isfinite(x) & np.isfinite(y)
                x, y = np.where(pair, x, 0.0), np.where(pair, y, 0.0)
                found = sums(x, y, np.where(pair, 1.0, np.nan)) + sums(x, y, np.where(pair, w, np.nan))
                keys = {c: [k] * len(features) for c, k in zip(by, key, strict=True)}
                yield pd.DataFrame({**keys, "_f": range(len(features)), **dict(zip(out, found, strict=True))})

    ship_package(df.sparkSession)
    parts = sel.mapInPandas(partial, schema)
    whole = Window.partitionBy(*by, "_f")
    col = lambda side, c: F.col(f"{side}_{c}")
    mean = {f"{s}_m{v}": F.try_divide(F.sum(col(s, v) + col(s, f"a{v}") * col(s, "sum")).over(whole), F.sum(col(s, "sum")).over(whole)) for s in "uw" for v in "xy"}

    def about_mean(side: str, a: str, b: str) -> Column:
        """The sum of products moved from the means of the batches to the mean of all rows."""
        da, db = (col(side, f"m{v}") - col(side, f"a{v}") for v in (a, b))
        return F.sum(col(side, a + b) - da * col(side, b) - db * col(side, a) + col(side, "sum") * da * db)

    squares = {"u": "", "w": "w_"}
    per = parts.withColumns(mean).groupBy(*by, "_f").agg(
        F.sum("u_n").cast("long").alias("n"), F.sum("w_n").cast("long").alias("wn"), F.sum("w_sum").alias("w_total"),
        *[about_mean(side, a, b).alias(f"{prefix}{a}{b}") for side, prefix in squares.items() for a, b in ("xx", "yy", "xy")],
    )
    feature = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("_f") + 1)
    return per.where("n > 0").withColumnRenamed("w_total", "w_sum").withColumn("feature", feature).drop("_f")
