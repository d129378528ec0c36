"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, and is written as Parquet below
the shared checkpoint folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.exact_copies import without_copies
from panelspark.llm.language import with_clear_language
from panelspark.llm.mixture import mixed
from panelspark.llm.near_copies import without_near_copies
from panelspark.llm.packing import pack
from panelspark.llm.store import documents, stored


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language is not clear."""
    return with_clear_language(docs)


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return without_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: five-word shingles, similarity 0.8."""
    return without_near_copies(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents in proportion to the weights of their domains, languages and sources."""
    return mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of all documents into training sequences."""
    return pack(docs)


STAGES = [
    ("language", clear_language),
    ("exact_copies", one_of_each_text),
    ("near_copies", one_of_near_copies),
    ("mixture", weighted_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder: one row per packed piece."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
