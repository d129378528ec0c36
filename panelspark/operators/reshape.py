"""Long (melted) views of wide panels, so that all features share one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long(df: DataFrame, keys: list[str], columns: list[str], name: str = "feature", value: str = "x") -> DataFrame:
    """One row per key and column: (keys..., name, value), value cast to double."""
    sel = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return sel.unpivot(keys, columns, name, value)


def long_text(df: DataFrame, keys: list[str], columns: list[str], name: str = "column", value: str = "value") -> DataFrame:
    """Like `long`, with values rendered as text (for key and category columns)."""
    sel = df.select(*keys, *[F.col(c).cast("string").alias(c) for c in columns])
    return sel.unpivot(keys, columns, name, value)


def explode_structs(df: DataFrame, keys: list[str], per_name: dict[str, dict[str, F.Column]], name: str = "feature") -> DataFrame:
    """Turn groups of wide columns into rows: one row per key and name, with named value columns."""
    fields = next(iter(per_name.values())).keys()
    arr = F.array(
        *[F.struct(F.lit(n).alias(name), *[cols[f].alias(f) for f in fields]) for n, cols in per_name.items()]
    )
    return df.select(*keys, F.inline(arr))


def every_name(df: DataFrame, name: str, names: list[str]) -> DataFrame:
    """`df` with one row for each of `names`, NULL in the other columns where it had none."""
    return df.sparkSession.createDataFrame([(n,) for n in names], f"{name} string").join(df, name, "left")
