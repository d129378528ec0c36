"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Division never raises: a zero divisor gives NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; infinities are kept."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast(T.DoubleType())).otherwise(x)


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL, non-NaN, non-infinite value."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(is_finite(x), x)


def finite_or_zero(c: str | Column) -> Column:
    """NULL, NaN and infinities become 0 (the fill rule of the linear and dense models)."""
    x = col(c).cast(T.DoubleType())
    return F.when(is_finite(x), x).otherwise(F.lit(0.0))


def clip(c: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (unlike least/greatest)."""
    x, lo, hi = col(c), col(lo), col(hi)
    return F.when(x < lo, lo).when(x > hi, hi).otherwise(x)


def safe_div(a: str | Column, b: str | Column) -> Column:
    return F.try_divide(col(a), col(b))


def safe_corr(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over complete pairs; NULL when constant or fewer than 2 pairs."""
    y, x = col(y), col(x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when(
        (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
        F.regr_sxy(y, x) / F.sqrt(sxx * syy),
    )


def skill_from_sums(s: str | Column, d: str | Column, on_zero: float = 0.0) -> Column:
    """Skill = sqrt(1 - clip(S/D, 0, 1)); `on_zero` when D = 0 (or there are no rows)."""
    s, d = col(s), col(d)
    ratio = F.try_divide(s, d)
    clipped = F.when(ratio < 0, 0.0).when(ratio > 1, 1.0).otherwise(ratio)
    return F.when(d.isNull() | (d == 0), F.lit(on_zero)).otherwise(F.sqrt(1.0 - clipped))


def skill_sums(y: str | Column, p: str | Column, w: str | Column) -> list[Column]:
    """The two additive sums behind skill: S = sum w(y-p)^2 and D = sum w*y^2."""
    y, p, w = col(y), col(p), col(w)
    return [F.sum(w * (y - p) * (y - p)).alias("_s"), F.sum(w * y * y).alias("_d")]


def weighted_skill(y: str | Column, p: str | Column, w: str | Column, on_zero: float = 0.0) -> Column:
    """Weighted skill as one aggregate expression."""
    y, p, w = col(y), col(p), col(w)
    return skill_from_sums(F.sum(w * (y - p) * (y - p)), F.sum(w * y * y), on_zero)


def bias_corrected_skew(n: Column, g1: Column) -> Column:
    """Sample skewness G1 from the population skewness g1."""
    return F.when((n >= 3), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def bias_corrected_kurt(n: Column, g2: Column) -> Column:
    """Sample excess kurtosis G2 from the population excess kurtosis g2."""
    return F.when((n >= 4), ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def kolmogorov_q(x: Column) -> Column:
    """Kolmogorov tail Q(x) = 2 sum_{j>=1} (-1)^(j-1) exp(-2 j^2 x^2), limited to [0, 1].

    For x < 1 the equivalent theta-function form 1 - sqrt(2 pi)/x sum
    exp(-(2j-1)^2 pi^2 / (8 x^2)) converges fast where the alternating sum does not.
    """
    js = F.sequence(F.lit(1), F.lit(100))
    alt = F.aggregate(
        js,
        F.lit(0.0),
        lambda acc, j: acc
        + F.when(j % 2 == 1, 1.0).otherwise(-1.0) * F.exp(-2.0 * j * j * x * x),
    ) * 2.0
    small = 1.0 - F.lit(math.sqrt(2 * math.pi)) / x * F.aggregate(
        js,
        F.lit(0.0),
        lambda acc, j: acc + F.exp(-((2 * j - 1) * (2 * j - 1)) * F.lit(math.pi**2) / (8.0 * x * x)),
    )
    q = F.when(x <= 0, 1.0).when(x < 1.0, small).otherwise(alt)
    return F.when(q < 0, 0.0).when(q > 1, 1.0).otherwise(q)


def level_of(name: str | Column, levels: dict[str, float] | None) -> Column:
    """The level of the column whose name is held in `name` (long tables); 0 when unknown."""
    if not levels:
        return F.lit(0.0)
    lookup = F.create_map(*[v for k, lv in levels.items() for v in (F.lit(k), F.lit(float(lv)))])
    return F.coalesce(F.element_at(lookup, col(name)), F.lit(0.0))


def centred(x: str | Column, name: str | Column, levels: dict[str, float] | None) -> Column:
    """`x` minus the level of its column (see `level_of`)."""
    return col(x) - level_of(name, levels)
