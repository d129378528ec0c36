"""Ordinary least squares by distributed normal equations.

Every task adds up the products of features and target for its rows, group by
group; no group's rows have to meet in one task.  The small (F x F) system is
solved per group on the Spark driver with a pseudo-inverse, which gives the
minimum-norm solution when the design is singular.  Predictions join the
coefficient table back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.stats import finite_or_zero
from panelspark.operators.regression import packed_rows, product_sums, solved


def zero_filled(df: DataFrame, features: list[str], target: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """NULL, NaN and infinities become 0 in the features (and the target, when given)."""
    cols = [F.col(k) for k in (keep or [])]
    cols += [finite_or_zero(f).alias(f) for f in features]
    if target is not None:
        cols.append(finite_or_zero(target).alias(target))
    return df.select(*cols)


def _products(df: DataFrame, by: list[str], features: list[str], target: str) -> tuple[np.ndarray, dict[tuple, np.ndarray]]:
    """The levels that features are measured from, and the sums of products of each group."""
    levels = df.agg(*[F.avg(f).alias(f) for f in features]).first() if features else {}
    shift = np.array([levels[f] or 0.0 for f in features], dtype=float)
    x = F.array(*[F.col(f).cast("double") for f in features]).cast("array<double>")
    rows = (df.dropna(subset=by) if by else df).select(*by, x.alias("x"), F.col(target).cast("double").alias("y"), F.lit(1.0).alias("w"))
    sums = product_sums(packed_rows(rows, by, shift), by, len(features) + 2, lambda key, z, w: [w])
    return shift, {key: found[0] for key, found in sums.items()}


def _coefficients(keys: DataFrame, by: list[str], features: list[str], shift: np.ndarray, products: dict[tuple, np.ndarray]) -> DataFrame:
    """The coefficient table of the groups in `products`; `keys` has the columns `by`."""
    out = []
    for key, sums in products.items():
        b = solved(sums, np.zeros(len(features)))
        out.append((*key, int(sums[0, 0]), float(b[0] - b[1:] @ shift), *map(float, b[1:])))
    schema = ", ".join([f"`{b}` {keys.schema[b].dataType.simpleString()}" for b in by] + ["n_fit bigint", "b0 double"] + [f"`b_{f}` double" for f in features])
    return keys.sparkSession.createDataFrame(out, schema)


def fit_ols(df: DataFrame, by: list[str], features: list[str], target: str) -> DataFrame:
    """Coefficient table (by..., n_fit, b0, b_<feature>...) of an unweighted least-squares fit with intercept.

    `df` must already be filled (no NULLs in features or target).
    """
    return _coefficients(df, by, features, *_products(df, by, features, target))


def fit_ols_in_ranges(df: DataFrame, step: str, ranges: DataFrame, by: list[str], features: list[str], target: str) -> DataFrame:
    """Like `fit_ols`, with one fit for each row (by..., low, high) of the small table `ranges`, on the rows with `step` from low to high.

    Ranges may overlap.  The steps are cut wherever one begins or ends, so a
    row is added up once, and a range's products are the sum of its pieces.
    """
    wanted = ranges.collect()
    cuts = sorted({r.low for r in wanted} | {r.high + 1 for r in wanted})
    pieces = {tuple(r[c] for c in by): [i for i, cut in enumerate(cuts) if r.low <= cut <= r.high] for r in wanted}
    piece = sum(((F.col(step) >= cut).cast("int") for cut in cuts), F.lit(-1))
    rows = df.withColumn("_piece", piece).where(F.col("_piece").isin(sorted({i for mine in pieces.values() for i in mine})))
    shift, products = _products(rows, ["_piece"], features, target)
    found = {key: [products[i,] for i in mine if (i,) in products] for key, mine in pieces.items()}
    return _coefficients(ranges, by, features, shift, {key: np.sum(parts, axis=0) for key, parts in found.items() if parts})


def predict_ols(df: DataFrame, coef: DataFrame, by: list[str], features: list[str], out: str = "prediction") -> DataFrame:
    """Join each row to its group's coefficients and add b0 + sum b_f * x_f (inner join: groups without a fit drop)."""
    j = df.join(F.broadcast(coef.drop("n_fit")), by)
    pred: Column = F.col("b0")
    for f in features:
        pred = pred + F.col(f"b_{f}") * F.col(f)
    return j.withColumn(out, pred).drop("b0", *[f"b_{f}" for f in features])
