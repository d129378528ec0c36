"""Reading corpus tables and keeping intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import job_dir
from panelspark.sources.panel import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `documents` table of a data folder."""
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet below the shared checkpoint folder and read back.

    This fixes values such as generated row numbers, and what follows does not
    depend on the executors that computed them.
    """
    path = job_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
