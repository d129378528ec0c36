"""Reading panel tables and deriving the current train rows.

Train deliveries arrive in arrival order with exact repeats and later
corrections of an id.  The *current* table keeps, per id, the row with the
latest ``ingested_at`` (identical repeats count once) and turns float NaN
into NULL once, so every downstream aggregate can rely on NULL alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import spec
from panelspark.functions.stats import finite_or_null, nan_to_null


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; a missing path raises."""
    return spark.read.parquet(table_path(data_dir, name))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every float column (a projection; pruned when unused)."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(nan_to_null(f.name).cast(f.dataType).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def latest_per_id(df: DataFrame, key: str = spec.ID, order: str = spec.INGESTED) -> DataFrame:
    """Per key, the row with the largest `order` value.

    One shuffle on the key; ids are nearly unique, so no key is hot.  Rows
    equal in (key, order) are identical copies, so which one survives does
    not matter; the id tie-break keeps the choice deterministic anyway.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def typical_levels(spark: SparkSession, data_dir: str, columns: list[str], table: str = "panel_train") -> dict[str, float]:
    """A typical value per column: one near the median of its finite values over all raw rows (0 if it has none).

    One-pass moment sums lose precision on a signal that barely moves around
    a large level; subtracting a nearby constant first keeps them exact, and
    leaves correlations and spreads unchanged.
    """
    raw = read_table(spark, data_dir, table)
    found = raw.agg(*[F.percentile_approx(finite_or_null(F.col(c).cast("double")), 0.5, 100).alias(c) for c in columns]).first()
    return {c: found[c] or 0.0 for c in columns}


def current_rows(raw: DataFrame) -> DataFrame:
    """Current train rows: latest version per id, NaN as NULL."""
    return latest_per_id(nan_as_null(raw))


def current_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(read_table(spark, data_dir, "panel_train"))


def test_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test panel with NaN as NULL (ids are unique as delivered)."""
    return nan_as_null(read_table(spark, data_dir, "panel_test"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_as_null(read_table(spark, data_dir, "model_scores"))


def int_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer-keyed panel; rows equal in (code, ts_index) are copies, so keep one."""
    return read_table(spark, data_dir, "int_panel").dropDuplicates(["code", "ts_index"])


def expected_id(df: DataFrame) -> F.Column:
    """The id a row must carry: its five keys joined by '__'."""
    return F.concat_ws(
        "__",
        F.col(spec.CODE),
        F.col(spec.SUB_CODE),
        F.col(spec.SUB_CATEGORY),
        F.col(spec.HORIZON).cast("string"),
        F.col(spec.TS).cast("string"),
    )


def invalid_reason(df: DataFrame, horizons: list[int] = spec.HORIZONS) -> F.Column:
    """Why a delivered row is invalid, or NULL when it is valid."""
    return (
        F.when(F.col(spec.HORIZON).isNull() | ~F.col(spec.HORIZON).isin(horizons), F.lit("bad_horizon"))
        .when(F.col(spec.TS).isNull() | (F.col(spec.TS) < 1), F.lit("bad_ts_index"))
        .when(F.col(spec.ID).isNull() | (F.col(spec.ID) != expected_id(df)), F.lit("id_mismatch"))
    )


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a `reason` column)."""
    tagged = raw.withColumn("_reason", invalid_reason(raw))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def steps_table(df: DataFrame) -> DataFrame:
    """Sorted distinct ts_index values with their 0-based position `pos`.

    The table has one row per time step, so it is bounded by the time span,
    not by the data volume; the positional window runs on that small table.
    """
    steps = df.select(spec.TS).distinct()
    return steps.withColumn("pos", F.row_number().over(Window.orderBy(spec.TS)) - 1)


def holdout_threshold(df: DataFrame, fraction: float = 0.88) -> int:
    """round(fraction * largest ts_index): a scalar read with one aggregate."""
    mx = df.agg(F.max(spec.TS)).first()[0]
    return int(round(fraction * mx)) if mx is not None else 0


# Reference SQL (DuckDB dialect) for the current train rows, used by the SQL
# checks of the reports: latest ingested_at per id, NaN read as NULL.
PANEL_DOUBLE_COLUMNS = (
    "feature_b feature_c feature_d feature_e feature_f feature_g feature_s feature_t feature_u feature_v "
    "feature_w feature_x feature_y feature_z feature_al feature_am feature_an feature_ao feature_by feature_bz "
    "feature_ca feature_cb feature_cd feature_cg y_target weight"
).split()


def sql_is_nan(c: str) -> str:
    """NaN test for reference SQL; spelled out because a bare isnan() can miss NaN read from Parquet."""
    return f"(isnan({c}) OR NOT (isfinite({c}) OR isinf({c})))"


def _nan_select(table: str, cols: list[str]) -> str:
    repl = ", ".join(f"CASE WHEN {sql_is_nan(c)} THEN NULL ELSE {c} END AS {c}" for c in cols)
    return f"SELECT * REPLACE ({repl}) FROM {table}"


CURRENT_TRAIN_SQL = (
    "cur AS (SELECT * FROM (" + _nan_select("panel_train", PANEL_DOUBLE_COLUMNS) + ") "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1)"
)
TEST_SQL = "tst AS (" + _nan_select("panel_test", [c for c in PANEL_DOUBLE_COLUMNS if c not in ("y_target", "weight")]) + ")"
