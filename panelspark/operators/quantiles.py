"""Exact quantiles of many columns per group, without sorting whole columns.

A sample gives cut points close below and above each quantile.  Every task then
counts the values of its rows below the lower cut and passes on only those
between the cuts, packed.  Counts and values of all tasks give the exact
quantile.  Should a quantile lie outside its cuts, the side where it lies is
searched in another pass, so a poor sample costs time but changes no result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelspark.session import ship_package, stored

# Rows of a group that its cut points are read from; groups with fewer rows have none.
SAMPLE_ROWS = 10_000
# Share of a very large group that is sampled, so that its cuts lie closer.
SAMPLE_SHARE = 0.001
# Standard errors between a sampled quantile and its cuts.
MARGIN = 5.0
# Rows that a task sorts by group at a time.
CHUNK_ROWS = 200_000

Cuts = dict[tuple[int, int], tuple[float, float]]


def in_chunks(batches: Iterator[pa.RecordBatch], rows: int = CHUNK_ROWS) -> Iterator[pa.Table]:
    """The rows of a task in tables of at least `rows` rows; the last may be smaller."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def column_quantiles(df: DataFrame, by: list[str], columns: list[str], probs: list[float], name: str = "column") -> DataFrame:
    """(by..., `name`, q, n, value): quantiles of each column per `by` group, interpolated at position q*(n-1).

    NULL values are ignored, as are groups with a NULL key; a column without
    values has no row.  `df` is read several times, so it should be cheap to read.
    """
    spark = df.sparkSession
    ship_package(spark)
    names = [f"_x{i}" for i in range(len(columns))]
    rows = df.dropna(subset=by) if by else df
    rows = rows.select(*by, *[F.col(c).cast("double").alias(x) for c, x in zip(columns, names)])
    key_types = {c: to_arrow_type(rows.schema[c].dataType) for c in by}
    key_schema = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in by)
    searches = [(i, j) for i in range(len(columns)) for j in range(len(probs))]
    everywhere = dict.fromkeys(searches, (-math.inf, math.inf))

    def cut_points(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        found = []
        for x in names:
            v = np.sort(sample[x].drop_null().to_numpy())
            for q in probs:
                reach = MARGIN * math.sqrt(q * (1 - q) * len(v)) + 2
                low, high = math.floor(q * len(v) - reach), math.ceil(q * len(v) + reach)
                found += [v[low] if low >= 0 else -math.inf, v[high] if high < len(v) else math.inf]
        return pa.table({c: pa.array([k.as_py()], key_types[c]) for c, k in zip(by, key)} | {"cuts": pa.array([found], pa.list_(pa.float64()))})

    cuts: dict[tuple, Cuts] = {}
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > SAMPLE_ROWS).collect()
    if sizes:
        large = F.broadcast(spark.createDataFrame(sizes, f"{key_schema}_size long"))
        sample = rows.join(large, by) if by else rows.crossJoin(large)
        sample = sample.where(F.rand(1) * F.col("_size") < F.greatest(F.lit(SAMPLE_ROWS), F.col("_size") * SAMPLE_SHARE)).drop("_size")
        for r in sample.groupBy(*by).applyInArrow(cut_points, f"{key_schema}cuts array<double>").collect():
            cuts[tuple(r[c] for c in by)] = dict(zip(searches, zip(r.cuts[::2], r.cuts[1::2])))

    def search(cuts: dict[tuple, Cuts], others: Cuts) -> DataFrame:
        """The quantiles between `cuts`, in groups without cuts those between `others`; `side` is where a missed one lies."""

        def pieces(rows: pa.Table) -> pa.RecordBatch:
            group = np.zeros(rows.num_rows, np.int64)
            for c in by:
                group = np.unique(group, return_inverse=True)[1] * rows.num_rows + rows[c].combine_chunks().dictionary_encode().indices.to_numpy()
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            keys = list(zip(*(rows[c].take(order[starts]).to_pylist() for c in by))) if by else [()]
            spans = list(zip(keys, starts, [*starts[1:], rows.num_rows]))
            out = []
            for i, x in enumerate(names):
                value, known = rows[x].to_numpy()[order], rows[x].is_valid().to_numpy()[order]
                for key, start, end in spans:
                    mine = cuts.get(key, others)
                    v = value[start:end][known[start:end]]
                    for j in range(len(probs)):
                        if len(v) and (i, j) in mine:
                            low, high = mine[i, j]
                            below = v < low
                            # NaN counts as the largest value.
                            near = v[~below & ((v <= high) | (high == math.inf))]
                            out.append((*key, i, j, len(v), int(below.sum()), near.tobytes()))
            types = [*key_types.values(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            return pa.record_batch([pa.array(v, t) for v, t in zip(zip(*out) if out else [[]] * len(types), types)], [*by, "_i", "_j", "n", "below", "near"])

        def near_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from map(pieces, in_chunks(batches))

        def pick(key: tuple[pa.Scalar, ...], found: pa.Table) -> pa.Table:
            *group, i, j = (k.as_py() for k in key)
            v = np.sort(np.frombuffer(b"".join(found["near"].to_pylist())))
            n, below = sum(found["n"].to_pylist()), sum(found["below"].to_pylist())
            place = probs[j] * (n - 1)
            low, high, part = math.floor(place) - below, math.ceil(place) - below, place - math.floor(place)
            side, value = -1 if low < 0 else int(high >= len(v)), None
            if not side:
                a, b = float(v[low]), float(v[high])
                # Between an infinite and another value the difference would be undefined.
                value = a if part == 0 else a * (1 - part) + b * part if math.inf in (abs(a), abs(b)) else a + (b - a) * part
            return pa.table({c: pa.array([k], key_types[c]) for c, k in zip(by, group)} | {
                "_i": pa.array([i], pa.int32()), "_j": pa.array([j], pa.int32()), "n": pa.array([n], pa.int64()), "value": pa.array([value], pa.float64()), "side": pa.array([side], pa.int32()),
            })

        near = rows.mapInArrow(near_values, f"{key_schema}_i int, _j int, n long, below long, near binary")
        return stored(near.groupBy(*by, "_i", "_j").applyInArrow(pick, f"{key_schema}_i int, _j int, n long, value double, side int"), "quantiles")

    found = part = search(cuts, everywhere)
    while missed := part.where("side <> 0").collect():
        again: dict[tuple, Cuts] = {}
        for r in missed:
            key = tuple(r[c] for c in by)
            low, high = cuts[key][r._i, r._j]
            # The neighbour of a quantile between two values may lie on the other side of the cut.
            again.setdefault(key, {})[r._i, r._j] = (-math.inf, high) if r.side < 0 else (low, math.inf)
        part, cuts = search(again, {}), again
        found = found.unionByName(part)
    found = found.where("side = 0")
    column, q = (F.element_at(F.array(*map(F.lit, values)), F.col(at) + 1) for values, at in ((columns, "_i"), ([float(p) for p in probs], "_j")))
    return found.select(*by, column.alias(name), q.alias("q"), "n", "value")
