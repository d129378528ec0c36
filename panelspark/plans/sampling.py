"""Seeded samples and the normality tests that run on them.

Draws are by hash order: each candidate gets a pseudo-random key from a
64-bit hash of its identity and the seed, and the sample is the candidates
with the smallest keys.  That is deterministic, needs no shuffle of the
whole input into one task, and gives the same rows on every rerun.  For a
per-column sample of k values, a first filter keeps only keys below a
threshold that leaves about twice k candidates per column, so the final
ordering runs on small groups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark import spec
from panelspark.functions.distributions import normal_cdf, normal_ppf
from panelspark.functions.stats import is_finite
from panelspark.operators.reshape import long
from panelspark.sources.panel import current_train
from panelspark.session import ship_package

SAMPLE_SIZE = 5000
SEED = 42
_UNIT = float(2**63)


def hash_unit(seed: int, *cols: str | F.Column) -> F.Column:
    """A pseudo-random number in [0, 1) fixed by the columns' values and the seed."""
    return F.abs(F.xxhash64(F.lit(seed), *cols).cast("double")) / _UNIT


def sample_entities(spark: SparkSession, data_dir: str, n: int = 50, seed: int = SEED) -> DataFrame:
    """Every current row of min(n, number of entities) entities chosen by a seeded draw."""
    cur = current_train(spark, data_dir)
    order = [spec.ID, *spec.ENTITY] + [c for c in cur.columns if c not in (spec.ID, *spec.ENTITY)]
    ents = cur.select(*spec.ENTITY).distinct().withColumn("_u", hash_unit(seed, *spec.ENTITY))
    total = ents.count()
    if n >= total:
        return cur.select(*order)
    # keep keys below a cut that leaves about 2n candidates (never fewer than n in practice), then take the n
    # smallest exactly; what is broadcast back is bounded by the parameter n, not by the data
    cut = _cut(n, total)
    pre = ents.where(F.col("_u") < F.lit(cut))
    if pre.count() < n:
        pre = ents
    chosen = pre.orderBy("_u", *spec.ENTITY).limit(n).drop("_u")
    return cur.join(F.broadcast(chosen), spec.ENTITY, "left_semi").select(*order)


def _cut(k: int, n: int) -> float:
    """A hash-key threshold below which about 2k + 6 sqrt(k) of n uniform keys fall."""
    return min(1.0, (2.0 * k + 6.0 * math.sqrt(k) + 10.0) / n)


def column_samples(cur: DataFrame, columns: list[str], size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """(feature, x): per column, `size` finite values (all when fewer) with the smallest hash keys."""
    lg = long(cur, [spec.ID], columns).where(is_finite("x")).withColumn("_u", hash_unit(seed, spec.ID, "feature"))
    counts = {r["feature"]: r["n"] for r in lg.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    cut = {f: _cut(size, n) if n > size else 1.0 for f, n in counts.items()}
    lookup = F.create_map(*[v for f, c in cut.items() for v in (F.lit(f), F.lit(c))])
    pre = lg.where(F.col("_u") < F.element_at(lookup, F.col("feature")))
    w = Window.partitionBy("feature").orderBy("_u", spec.ID)
    return pre.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= size).select("feature", "x")


def anderson_darling(x: np.ndarray) -> float:
    """A^2 of a sample against the normal with the sample mean and (n-1) standard deviation."""
    y = np.sort(np.asarray(x, dtype=float))
    n = len(y)
    w = (y - y.mean()) / y.std(ddof=1)
    cdf = np.clip(normal_cdf(w), 1e-300, 1.0)
    sf = np.clip(normal_cdf(-w), 1e-300, 1.0)
    i = np.arange(1, n + 1)
    return float(-n - np.sum((2 * i - 1) / n * (np.log(cdf) + np.log(sf[::-1]))))


# Anderson-Darling critical values for the normal with estimated parameters, at
# 15, 10, 5, 2.5 and 1 percent, before the small-sample factor 1 + 4/n - 25/n^2.
AD_LEVELS = [15.0, 10.0, 5.0, 2.5, 1.0]
AD_CRITICAL = [0.576, 0.656, 0.787, 0.918, 1.092]


def _anderson_groups(batches: pd.DataFrame) -> pd.DataFrame:
    x = batches["x"].to_numpy(dtype=float)
    n = len(x)
    if n < 3 or np.std(x) == 0:
        stat = float("nan")
    else:
        stat = anderson_darling(x)
    crit = [round(c / (1 + 4.0 / n - 25.0 / (n * n)), 3) if n >= 3 else float("nan") for c in AD_CRITICAL]
    row = {"feature": batches["feature"].iloc[0], "n": n, "statistic": stat}
    for lvl, c in zip(AD_LEVELS, crit):
        row[f"critical_{str(lvl).replace('.', '_')}"] = c
    row["reject_at_5"] = bool(stat > crit[2]) if not math.isnan(stat) else None
    return pd.DataFrame([row])


def normality_anderson(spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Anderson-Darling statistic of each DOUBLE feature and the target on a seeded sample, with critical values."""
    cur = current_train(spark, data_dir)
    cols = spec.double_features(cur) + [spec.TARGET]
    crit_cols = ", ".join(f"critical_{str(lvl).replace('.', '_')} double" for lvl in AD_LEVELS)
    schema = f"feature string, n long, statistic double, {crit_cols}, reject_at_5 boolean"
    ship_package(spark)
    return column_samples(cur, cols, size, seed).groupBy("feature").applyInPandas(_anderson_groups, schema)


# Royston's approximation to the Shapiro-Wilk coefficients and the null distribution of W.
_SW_C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
_SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_SW_SMALL_GAMMA = [-2.273, 0.459]
_SW_SMALL_MU = [0.544, -0.39978, 0.025054, -6.714e-4]
_SW_SMALL_SIGMA = [1.3822, -0.77857, 0.062767, -0.0020322]
_SW_MU = [-1.5861, -0.31082, -0.083751, 0.0038915]
_SW_SIGMA = [-0.4803, -0.082676, 0.0030302]


def _poly(c: list[float], x: float) -> float:
    return sum(ci * x**i for i, ci in enumerate(c))


def shapiro_wilk(x: np.ndarray) -> tuple[float, float]:
    """(W, p-value) for 3 <= n <= 5000."""
    y = np.sort(np.asarray(x, dtype=float))
    n = len(y)
    m = normal_ppf((np.arange(1, n + 1) - 0.375) / (n + 0.25))
    ssq = float(np.sum(m * m))
    u = 1.0 / math.sqrt(n)
    a = np.zeros(n)
    if n == 3:
        a[0], a[-1] = -math.sqrt(0.5), math.sqrt(0.5)
    else:
        an = m[-1] / math.sqrt(ssq) + _poly(_SW_C1, u)
        if n > 5:
            an1 = m[-2] / math.sqrt(ssq) + _poly(_SW_C2, u)
            phi = (ssq - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
            a = m / math.sqrt(phi)
            a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
        else:
            phi = (ssq - 2 * m[-1] ** 2) / (1 - 2 * an**2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    d = float(np.sum((y - y.mean()) ** 2))
    w = min(1.0, float(np.dot(a, y)) ** 2 / d)
    if n == 3:
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, min(1.0, p)
    if n <= 11:
        gamma = _poly(_SW_SMALL_GAMMA, n)
        if math.log1p(-w) >= gamma:
            return w, 0.0
        z = (-math.log(gamma - math.log1p(-w)) - _poly(_SW_SMALL_MU, n)) / math.exp(_poly(_SW_SMALL_SIGMA, n))
    else:
        ln = math.log(n)
        z = (math.log1p(-w) - _poly(_SW_MU, ln)) / math.exp(_poly(_SW_SIGMA, ln)) if w < 1 else -math.inf
    return w, float(normal_cdf(np.array([-z]))[0])


def _shapiro_groups(batches: pd.DataFrame) -> pd.DataFrame:
    x = batches["x"].to_numpy(dtype=float)
    n = len(x)
    if n < 3 or np.std(x) == 0:
        w, p = float("nan"), float("nan")
    else:
        w, p = shapiro_wilk(x)
    return pd.DataFrame([{"feature": batches["feature"].iloc[0], "n": n, "w": w, "p_value": p, "reject": bool(p < 0.05) if not math.isnan(p) else None}])


def normality_shapiro(spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Shapiro-Wilk W and p-value per DOUBLE feature and the target on a seeded sample; reject at 0.05."""
    cur = current_train(spark, data_dir)
    cols = spec.double_features(cur) + [spec.TARGET]
    schema = "feature string, n long, w double, p_value double, reject boolean"
    ship_package(spark)
    return column_samples(cur, cols, size, seed).groupBy("feature").applyInPandas(_shapiro_groups, schema)
