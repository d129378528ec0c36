"""Importance resampling: draws documents that look like a target set.

Runs of words are hashed into buckets.  How much more frequent a bucket is in
the target texts than in the corpus gives its gain, and one array of gains
scores every document.  A Gumbel variate, fixed by seed and key, is added; the
highest sums are then a weighted draw without replacement.

The draw needs exact ranks, found by sorting with regular samples.  Every task
sorts its scores and marks them at regular distances.  The marks of all tasks
split the scores into segments of about equal size, and counts of the segments
tell how many scores come before each.  Only segments within the draw are sent
around, sorted and numbered.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.store import documents, stored
from panelspark.session import ship_package
from panelspark.sources.panel import read_table

BUCKETS = 10_000
SEED = 2024
# Words are runs of digits, letters in lower case and bytes beyond ASCII; everything else separates them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
PIECE_BYTES = 1 << 20
CACHED_FEATURES = 1 << 20
# About how many scores reach the Spark driver as marks between segments.
MARKS = 1 << 18


class BucketOf(dict):
    """The bucket of each feature met so far; emptied when full."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= CACHED_FEATURES:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.buckets
        return bucket


def feature_buckets(text: bytes, longest_run: int, bucket_of: BucketOf) -> Iterator[tuple[int, np.ndarray]]:
    """(number of words, buckets of the features) for one piece of a text after another."""
    at, before = 0, []
    while at < len(text):
        end = min(at + PIECE_BYTES, len(text))
        while end < len(text) and WORD_BYTES[text[end]] != 32:
            end += 1
        words = text[at:end].translate(WORD_BYTES).split()
        # Runs that end in this piece may begin in the one before.
        joined, old = before + words, len(before)
        runs = [words] + [map(b" ".join, zip(*(joined[max(0, old - n + 1) + i :] for i in range(n)))) for n in range(2, longest_run + 1)]
        yield len(words), np.fromiter(map(bucket_of.__getitem__, chain(*runs)), np.int64)
        before = joined[len(joined) - longest_run + 1 :] if longest_run > 1 else []
        at = end


def bucket_counts(df: DataFrame, text: str, longest_run: int, buckets: int) -> np.ndarray:
    """Number of features of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bucket_of = np.zeros(buckets, np.int64), BucketOf(buckets)
        for batch in batches:
            for document in batch.column(0).to_pylist():
                for _, found in feature_buckets(document or b"", longest_run, bucket_of):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(total[used])})

    counts = np.zeros(buckets, np.int64)
    for r in df.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log ratio of its smoothed shares in target and corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = (target + 1.0) * all_corpus / ((corpus + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def gumbel(key: Column, seed: int) -> Column:
    """1000 times a standard Gumbel variate that seed and key determine, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def scored(df: DataFrame, target: DataFrame, key: str, text: str, target_text: str, longest_run: int, buckets: int, seed: int) -> DataFrame:
    """(key, n_words, n_features, weight, score) for every row."""
    gain = gains(bucket_counts(df, text, longest_run, buckets), bucket_counts(target, target_text, longest_run, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of = BucketOf(buckets)
        for batch in batches:
            sums = np.zeros((batch.num_rows, 3), np.int64)
            for i, document in enumerate(batch.column(1).to_pylist()):
                for n_words, found in feature_buckets(document or b"", longest_run, bucket_of):
                    sums[i] += n_words, len(found), gain[found].sum()
            yield pa.record_batch({"key": batch.column(0)} | {c: pa.array(sums[:, i]) for i, c in enumerate(("n_words", "n_features", "weight"))})

    kind = df.schema[key].dataType.simpleString()
    weighed = df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + gumbel(F.col("key"), seed))


def ranked(rows: DataFrame, draw: int, n: int) -> DataFrame:
    """`rows` (key, score, ...) with `rank`: 1 to `draw` from the highest score on, NULL beyond; ties go to the smaller key.

    The random part spreads rows of equal weight over thousands of scores, so
    rows of one score can stay together.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = min(MARKS // 16, math.ceil(tasks * n / max(1, draw)))
    distance = max(1, n // MARKS)
    # The lower 33 bits of these numbers count the rows of a task; each task starts its marks elsewhere.
    place = F.monotonically_increasing_id()
    run = rows.select("score").sortWithinPartitions(F.desc("score")).withColumn("place", place)
    mark = F.pmod(F.col("place").bitwiseAND((1 << 33) - 1) + F.xxhash64(F.shiftright("place", 33)), F.lit(distance)) == 0
    marks = np.sort(run.where(mark).select((-F.col("score")).alias("score")).toArrow()["score"].to_numpy())
    splitters = np.unique(marks[np.arange(1, segments) * len(marks) // segments]) if len(marks) else marks

    @F.pandas_udf("int")
    def segment_of(score: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, -score.to_numpy(), side="right").astype(np.int32))

    rows = rows.withColumn("segment", segment_of("score"))
    sizes = np.zeros(len(splitters) + 1, np.int64)
    for r in rows.groupBy("segment").count().collect():
        sizes[r.segment] = r["count"]
    before = np.cumsum(sizes) - sizes
    reached = int(np.searchsorted(before, draw))
    within = rows.where(F.col("segment") < reached)
    offset = F.get(F.lit(before[: max(1, reached)].tolist()), F.col("segment"))
    rank = offset + F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "key"))
    within = within.withColumn("rank", rank.cast("long")).withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    return within.unionByName(rows.where(F.col("segment") >= reached).withColumn("rank", F.lit(None).cast("long"))).drop("segment")


def importance_ranks(
    df: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = 10,
    min_words: int = 20,
    longest_run: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """(`key`, n_features, weight, score, rank) for every row of `df`; rank is NULL for rows that are not drawn.

    Features are all runs of 1 to `longest_run` words, repeats counted.  Of the
    rows with at least `min_words` words, `percent` in a hundred are drawn.  A
    NULL or empty text has no features and weight 0.  Rows that repeat a key
    are weighed one by one and share its random part; NULL keys come first
    among ties.  An empty target gives weights by rarity in the corpus alone.
    """
    ship_package(df.sparkSession)
    rows = stored(scored(df, target, key, text, target_text, longest_run, buckets, seed), "importance")
    enough = F.col("n_words") >= min_words
    n = rows.where(enough).count()
    all_ranked = ranked(rows.where(enough), n * percent // 100, n).unionByName(rows.where(~enough), allowMissingColumns=True)
    return all_ranked.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")


def resampled(df: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The drawn rows of `df`, all columns unchanged; rows that repeat a key come together if one of them is drawn."""
    drawn = importance_ranks(df, target, key, **options).where("rank is not null").select(key)
    return df.alias("all").join(drawn.alias("drawn"), F.col(f"all.{key}").eqNullSafe(F.col(f"drawn.{key}")), "left_semi")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by likeness to the benchmark texts: doc_id, n_features, weight, score, rank."""
    return importance_ranks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
