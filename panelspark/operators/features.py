"""Row-wise and window features of a panel.

Every frame counts rows, not time units: a series that skips steps simply
has its previous present row as neighbour.  Series windows are partitioned
by the series key, so a task holds one series (bounded by the time span),
and every lag and rolling output of one key shares a single exchange, sort
and window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import spec
from panelspark.operators.ranking import positions_in_order
from panelspark.session import ship_package

EPS7 = 1e-7
EPS8 = 1e-8

# Cross-sections are dealt into this many buckets, so that small ones share a call.
RANK_BUCKETS = 512


def series_window(keys: list[str] | None = None, order: str = spec.TS) -> Window:
    return Window.partitionBy(*(keys or spec.SERIES)).orderBy(order)


# ---------------------------------------------------------------- row-wise


def pair_features(df: DataFrame) -> DataFrame:
    """Differences, ratios and the imbalance of the fixed signal pairs (NULL on a zero divisor)."""
    al, am, cg, by = (F.col(c) for c in ("feature_al", "feature_am", "feature_cg", "feature_by"))
    return df.withColumns(
        {
            "d_al_am": al - am,
            "d_cg_by": cg - by,
            "r_al_am": F.try_divide(al, am + EPS7),
            "ratio_al_am": F.try_divide(al, am + EPS8),
            "imbalance_cg_by": F.try_divide(cg - by, cg + by + EPS8),
        }
    )


def spread_ratio_features(df: DataFrame) -> DataFrame:
    """Spread, ratio and imbalance features of the sequential bundle."""
    al, am, cg, by = (F.col(c) for c in ("feature_al", "feature_am", "feature_cg", "feature_by"))
    return df.withColumns(
        {
            "spread_al_am": al - am,
            "spread_cg_by": cg - by,
            "ratio_al_am": F.try_divide(al, am + EPS8),
            "imbalance_cg_by": F.try_divide(cg - by, cg + by + EPS8),
        }
    )


def cycle_feature(period: float = 100.0) -> Column:
    return F.sin(2 * math.pi * F.col(spec.TS) / period)


def _x(name: str) -> Column:
    return F.col(f"feature_{name}")


def discovered_formulas() -> dict[str, Column]:
    """The 43 fixed symbolic combinations of raw signals (products, ratios, powers).

    Ratios add eps = 1e-7 to the divisor, and a zero divisor gives NULL.
    The constants are the fitted values of the symbolic search.
    """
    e = EPS7
    t = _x("t")
    bz, s, u, v = _x("bz"), _x("s"), _x("u"), _x("v")

    def div(a: Column, b: Column) -> Column:
        return F.try_divide(a, b + e)

    out = {
        "gp_l_ca_t": _x("l") * _x("ca") * t,
        "gp_ca_t": _x("ca") * t,
        "psr_bz_t2": bz * t * t,
        "psr_bz_div_bp_t2": div(bz, div(_x("bp"), t * t)),
        "psr_vu_abs": F.abs(v * u),
        "psr_bz_t": bz * t,
        "psr_neg_s": -s,
        "psr_u_scaled": F.lit(-0.07338854) * u,
        "h1_cd_div_c_q": div(_x("cd"), _x("c")) * _x("q"),
        "h1_aw_inv": F.try_divide(F.lit(-7.465855), F.lit(2.7417014) - _x("aw") + e),
        "h1_d_s": _x("d") * s,
        "h1_abs_bz": F.abs(bz),
        "h3_bz_triple": 3 * bz,
        "h3_bz_f_ratio": bz + F.try_divide(bz, F.lit(0.87934214) - _x("f") + e),
        "h3_f_bz": (_x("f") - 7.829302) * bz,
        "h3_bz_f_minus_b_bz": bz * _x("f") - _x("b") * bz,
        "h10_ah_w_bv": _x("ah") + _x("w") * _x("bv"),
        "h10_bs_x_aa": (_x("bs") + _x("x")) * _x("aa"),
        "h10_ar_ch": _x("ar") - _x("ch"),
        "h10_z_bz2": _x("z") * bz * bz,
        "h10_bz_abs_bz": bz * F.abs(bz),
        "h10_bz_s": bz * s,
        "h10_bm_scaled": F.lit(-0.0021058018) * _x("bm"),
        "h25_b_bz": _x("b") * bz,
        "h25_bx_bz": _x("bx") * bz,
        "h25_n_bz": _x("n") * bz,
        "h25_e_bz": _x("e") * bz,
        "h25_o_bz": _x("o") + bz,
        "h25_s_bz_shift": s * (bz + 1.4804125),
        "h25_cd_abs_bz": F.abs(_x("cd")) * bz,
        "bz_squared": bz * bz,
        "bz_cubed": bz * bz * bz,
        "s_squared": s * s,
        "t_squared": t * t,
        "al_div_am": div(_x("al"), _x("am")),
        "bz_div_s": div(bz, s),
        "cd_div_bz": div(_x("cd"), bz),
        "bz_div_bp": div(bz, _x("bp")),
        "al_bz": _x("al") * bz,
        "al_s": _x("al") * s,
        "v_u": v * u,
        "cg_by": _x("cg") * _x("by"),
    }
    out["h10_complex"] = (out["h10_ah_w_bv"] + out["h10_bs_x_aa"] + out["h10_ar_ch"]) * bz
    return out


def add_discovered_features(df: DataFrame) -> DataFrame:
    """Add the 43 symbolic combinations; signals absent from the table count as NULL."""
    present = set(df.columns)
    needed = {
        f"feature_{n}"
        for n in "l ca t bz bp v u s cd c q aw d f b ah w bv bs x aa ar ch z bm bx n e o al am cg by".split()
    }
    missing = sorted(needed - present)
    base = df.withColumns({m: F.lit(None).cast("double") for m in missing}) if missing else df
    return base.withColumns(discovered_formulas()).drop(*missing)


# ---------------------------------------------------------------- series windows


def lag_diff_columns(features: list[str], lags=(1, 3, 10), keys: list[str] | None = None) -> dict[str, Column]:
    w = series_window(keys)
    out: dict[str, Column] = {}
    for f in features:
        for k in lags:
            out[f"{f}_lag{k}"] = F.lag(f, k).over(w)
        out[f"{f}_diff1"] = F.col(f) - F.lag(f, 1).over(w)
    return out


def rolling_columns(features: list[str], sizes=(5, 10), keys: list[str] | None = None) -> dict[str, Column]:
    w = series_window(keys)
    out: dict[str, Column] = {}
    for f in features:
        for n in sizes:
            frame = w.rowsBetween(1 - n, 0)
            out[f"{f}_roll{n}"] = F.avg(f).over(frame)
            out[f"{f}_rollstd{n}"] = F.stddev_samp(f).over(frame)
    return out


def fill_forward_back_columns(features: list[str], keys: list[str] | None = None) -> dict[str, Column]:
    w = series_window(keys)
    past = w.rowsBetween(Window.unboundedPreceding, 0)
    future = w.rowsBetween(0, Window.unboundedFollowing)
    return {
        f"{f}_filled": F.coalesce(
            F.col(f), F.last(f, ignorenulls=True).over(past), F.first(f, ignorenulls=True).over(future), F.lit(0.0)
        )
        for f in features
    }


def ewm_frame(df: DataFrame, features: list[str], span: float = 5.0, keys: list[str] | None = None, kept: list[str] | None = None) -> DataFrame:
    """Exponentially weighted mean per series by the non-adjusted recurrence, carried through gaps.

    alpha = 2/(span+1).  The first value sets m = x, w = 1; each later row
    sets w = w(1-alpha) and, if x is present, m = (w m + alpha x)/(w + alpha)
    and w = 1.  Output m on every row from the first value on.
    Infinite values count as missing.

    The recurrence runs per series with `applyInArrow`: one group is one
    series, bounded by the time span.  Returns (keys..., ts_index, kept..., <f>_ewm5...).
    """
    keys = list(keys or spec.SERIES)
    names = [*keys, spec.TS, *(kept or [])]
    sel = df.select(*dict.fromkeys([*names, *features]))
    schema = T.StructType([*(sel.schema[c] for c in names), *(T.StructField(f"{f}_ewm{int(span)}", T.DoubleType()) for f in features)])

    def run(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows[spec.TS].to_numpy(), kind="stable")
        series = pd.DataFrame({f: rows[f].to_numpy()[order].astype(float) for f in features})
        means = np.empty((len(order), len(features)))
        means[order] = series.ewm(span=span, adjust=False).mean()
        return _with_doubles(rows.select(names), schema, means.T, np.isnan(means.T))

    ship_package(sel.sparkSession)
    return sel.groupBy(*keys).applyInArrow(run, schema)


def _with_doubles(rows: pa.Table, schema: T.StructType, columns: Iterable[np.ndarray], missing: Iterable[np.ndarray]) -> pa.Table:
    """`rows` with the columns that end `schema` appended, NULL where `missing`."""
    for name, values, gaps in zip(schema.names[rows.num_columns :], columns, missing, strict=True):
        rows = rows.append_column(name, pa.array(values, pa.float64(), mask=gaps))
    return rows


def cross_section_ranks(df: DataFrame, features: list[str], rank_by: list[str] | None = None, suffix: str = "_rk") -> DataFrame:
    """Percent rank (average rank / non-NULL count) of each feature within its cross-section.

    Rows travel once for all features.  A task ranks a bucket of whole cross-sections at a time.
    """
    rank_by = list(rank_by or [spec.HORIZON, spec.TS])
    names = df.columns
    schema = T.StructType([*df.schema.fields, *(T.StructField(f + suffix, T.DoubleType()) for f in features)])

    def run(rows: pa.Table) -> pa.Table:
        section = rows.select(rank_by).to_pandas().groupby(rank_by, dropna=False, sort=False).ngroup().to_numpy()
        known = [rows[f].is_valid().to_numpy() for f in features]
        ranks = np.zeros((len(features), rows.num_rows))
        for f, valid, rank in zip(features, known, ranks):
            rank[valid] = _percent_ranks(section[valid], rows[f].drop_null().to_numpy())
        return _with_doubles(rows.select(names), schema, ranks, [~valid for valid in known])

    ship_package(df.sparkSession)
    bucket = F.pmod(F.hash(*rank_by), F.lit(RANK_BUCKETS))
    return df.groupBy(bucket.alias("_bucket")).applyInArrow(run, schema)


def _percent_ranks(group: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Average rank of each value within its group, over the size of the group."""
    order = np.lexsort((x, group))
    g, v = group[order], x[order]
    new_group = np.diff(g, prepend=-1) != 0
    same = np.concatenate([[False], (v[1:] == v[:-1]) | (np.isnan(v[1:]) & np.isnan(v[:-1]))])[: len(v)]
    starts, ties = np.flatnonzero(new_group), np.flatnonzero(new_group | ~same)
    sizes, lengths = np.diff(starts, append=len(v)), np.diff(ties, append=len(v))
    first = ties - np.repeat(starts, sizes)[ties]
    out = np.empty(len(v))
    out[order] = np.repeat((2 * first + lengths + 1) / 2.0, lengths) / np.repeat(sizes, sizes)
    return out


def group_zscores(df: DataFrame, features: list[str], group: str = spec.SUB_CATEGORY) -> DataFrame:
    """z = (x - mean)/(sample std + 1e-8) within (ts_index, group), all horizons together."""
    w = Window.partitionBy(spec.TS, group)
    return df.withColumns(
        {
            f"z_score_{f}_{group}": (F.col(f) - F.avg(f).over(w)) / (F.stddev_samp(f).over(w) + EPS8)
            for f in features
        }
    )


def ordered_lags(df: DataFrame, values: list[str], keys: list[str], order: list[str], lags=(1, 3, 5)) -> DataFrame:
    """Lags k rows back within `keys` ordered by `order`, for keys that hold many rows.

    Positions come from `positions_in_order`, and each lag is an equi-join on
    (keys, position - k): no task ever holds a whole key.
    """
    pos = positions_in_order(df, keys, order, "_pos")
    prev = pos.select(*keys, F.col("_pos").alias("_ppos"), *[F.col(v).alias(f"_prev_{v}") for v in values])
    out = pos
    for k in lags:
        shifted = prev.select(
            *keys,
            (F.col("_ppos") + k).alias("_pos"),
            *[F.col(f"_prev_{v}").alias(f"lag_{k}_{v}") for v in values],
        )
        out = out.join(shifted, [*keys, "_pos"], "left")
    return out.drop("_pos")


def decay_weight_columns(df: DataFrame, half_lives: dict[int, float] | None = None, by: list[str] | None = None, steps: DataFrame | None = None) -> DataFrame:
    """Add `decay` = exp(-ln2 (max_ts - ts)/half_life(horizon)), max_ts per slice (`by`, default horizon).

    The last steps are read from `steps`, for rows that are costly to derive twice.
    """
    half_lives = half_lives or spec.DECAY_HALF_LIVES
    by = list(by or [spec.HORIZON])
    hl = F.create_map(*[x for h, v in half_lives.items() for x in (F.lit(h), F.lit(float(v)))])
    # the anchor is one number per slice: an aggregate joined back, never a window over a whole slice
    anchors = (df if steps is None else steps).groupBy(*by).agg(F.max(spec.TS).alias("_max_ts"))
    out = df.join(anchors, by, "left")
    decay = F.exp(-math.log(2.0) * (F.col("_max_ts") - F.col(spec.TS)) / F.element_at(hl, F.col(spec.HORIZON)))
    return out.withColumn("decay", decay).drop("_max_ts")
