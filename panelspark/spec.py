"""Column roles of a panel table.

The panel has string entity keys, an integer horizon and time step, anonymous
numeric signals named ``feature_*``, a target and a scoring weight.  Roles are
read from the schema, never from positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

ID = "id"
CODE = "code"
SUB_CODE = "sub_code"
SUB_CATEGORY = "sub_category"
HORIZON = "horizon"
TS = "ts_index"
TARGET = "y_target"
WEIGHT = "weight"
INGESTED = "ingested_at"

ENTITY = [CODE, SUB_CODE, SUB_CATEGORY]
SERIES = [CODE, SUB_CODE, SUB_CATEGORY, HORIZON]
KEY_COLUMNS = [ID, CODE, SUB_CODE, SUB_CATEGORY, HORIZON, TS]

# Forecast horizons of the panel and the time-decay half-life of each.
HORIZONS = [1, 3, 10, 25]
DECAY_HALF_LIVES = {1: 500.0, 3: 700.0, 10: 1000.0, 25: 1500.0}

# Fitting seeds of the two model families.
TREE_SEEDS = [42, 2024, 7, 11, 999]
NET_SEEDS = [0, 1, 2, 3]

# Signals used by the pair, lag and rolling feature builders.
CONTEXT_FEATURES = ["feature_al", "feature_am", "feature_cg", "feature_by", "feature_s"]


def double_features(df: DataFrame) -> list[str]:
    """The DOUBLE signal columns (``feature_*``), in schema order."""
    return [
        f.name
        for f in df.schema.fields
        if f.name.startswith("feature_") and isinstance(f.dataType, T.DoubleType)
    ]


def numeric_features(df: DataFrame) -> list[str]:
    """Every numeric ``feature_*`` column, in schema order."""
    return [
        f.name
        for f in df.schema.fields
        if f.name.startswith("feature_") and isinstance(f.dataType, T.NumericType)
    ]


def profiled_numeric_columns(df: DataFrame) -> list[str]:
    """DOUBLE features, then ``feature_a``, ``feature_ch``, target and weight when present."""
    cols = double_features(df)
    for c in ("feature_a", "feature_ch", TARGET, WEIGHT):
        if c in df.columns:
            cols.append(c)
    return cols
