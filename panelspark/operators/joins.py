"""Joins against small tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table (in rows) sent whole to every executor; time-step and fold tables
# stay far below it, and anything larger is joined by shuffle instead.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`df` hinted for broadcast when it has at most `max_rows` rows, else unchanged (a shuffle join).

    `rows` is the row count when the caller already knows it; otherwise the
    table is cached and counted, so the join reuses what was counted.
    """
    if rows is None:
        df = df.cache()
        rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df
