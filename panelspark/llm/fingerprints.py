"""Similarity digests of texts from their least probable byte windows.

Every run of 64 bytes has a Shannon entropy.  How common each entropy is, is
counted over all documents, and windows rank by the rarity of theirs.  A window
that is the rarest among its neighbours at least 16 times is a feature of the
text.  Where none is, as in many short texts, the one that is so most often is.
Features go, in order, into a chain of Bloom filters of 2048 bits, at most 160
into each.  Two digests are alike as far as their filters overlap
beyond what chance explains.

Small edits change few windows, so most features stay.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.hashing import BYTE_BASES, mix, powers
from panelspark.llm.store import documents
from panelspark.session import ship_package

WINDOW = 64
NEIGHBOURS_LOG2 = 6
MIN_POPULARITY = 16
ENTROPY_BINS = 1024
WEAK_BINS = ENTROPY_BINS // 6  # below one bit a byte: padding and repeated characters
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
# Texts are read in blocks of this size, which bounds memory.
BLOCK_BYTES = 1 << 20

_counts = np.arange(WINDOW + 1)
WEIGHTS = _counts * np.log2(np.maximum(_counts, 1))


def entropy_bins(data: np.ndarray) -> np.ndarray:
    """Entropy of every window of `data`, in `ENTROPY_BINS` steps from 0 to 6 bits.

    Moving a window by one byte changes the counts of two byte values.  Their
    old counts follow from the sorted places of equal bytes.
    """
    n = len(data)
    places = np.argsort(data, kind="stable")
    key = data[places].astype(np.int64) * (n + 2 * WINDOW) + places
    at = np.arange(n)
    before, after = np.empty(n, np.int64), np.empty(n, np.int64)
    before[places] = at - np.searchsorted(key, key - (WINDOW - 1))
    after[places] = np.searchsorted(key, key + (WINDOW - 1), side="right") - 1 - at
    steps = np.diff(WEIGHTS)
    total = np.empty(n - WINDOW + 1)
    total[0] = WEIGHTS[np.bincount(data[:WINDOW])].sum()
    total[1:] = total[0] + np.cumsum(steps[before[WINDOW:]] - steps[after[: n - WINDOW]])
    entropy = np.log2(WINDOW) - total / WINDOW
    return np.clip(np.rint(entropy / np.log2(WINDOW) * (ENTROPY_BINS - 1)), 0, ENTROPY_BINS - 1).astype(np.int64)


def blocks(text: bytes) -> Iterator[np.ndarray]:
    """Blocks that together hold every window once; a text below one window is padded to one."""
    data = np.frombuffer(text.ljust(WINDOW, b"\0") if text else b"", np.uint8)
    for start in range(0, len(data) - WINDOW + 1, BLOCK_BYTES):
        yield data[start : start + BLOCK_BYTES + WINDOW - 1]


def features(text: bytes, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the text's features, in order and without repeats; only an empty text has none."""
    found, spare = [], []
    for data in blocks(text):
        bins = entropy_bins(data)
        order = (ranks[bins] << 32) + np.arange(len(bins))
        least = order
        for step in range(NEIGHBOURS_LOG2):
            if len(least) > 1 << step:
                least = np.minimum(least[: -(1 << step)], least[1 << step :])
        popular = np.bincount(least & 0xFFFFFFFF)
        chosen = np.flatnonzero(popular >= min(MIN_POPULARITY, len(least)))
        if len(bins) > WINDOW:
            chosen = chosen[bins[chosen] >= WEAK_BINS]
        up, down = powers(BYTE_BASES[0], len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)])
        hashed = lambda at: mix((sums[at + WINDOW] - sums[at]) * down[at])
        found.append(hashed(chosen))
        if not len(chosen):
            # Padding stands for a text only if there is nothing else.
            strong = popular * (bins[: len(popular)] >= WEAK_BINS)
            top = (strong if strong.any() else popular).argmax(keepdims=True)
            spare.append((bool(strong.any()), int(popular[top[0]]), hashed(top)[0]))
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.concatenate(found)
    if not len(hashes):
        return np.array([max(spare)[2]], np.uint64)
    return hashes[np.sort(np.unique(hashes, return_index=True)[1])]


def digest(text: bytes, ranks: np.ndarray) -> np.ndarray:
    """The text's chain of Bloom filters, one row of 64-bit words for each."""
    hashes = features(text, ranks)
    bits = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    link = np.arange(len(hashes)) // FILTER_FEATURES
    for i in range(HASHES):
        bits[link, (hashes >> np.uint64(11 * i) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1).view(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Mean over the shorter chain's filters of their best overlap in the other, from 0 (chance) to 1.  Empty digests are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    ones_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    scores = []
    for row in a:
        ones = int(np.bitwise_count(row).sum())
        both = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance = ones * ones_b / FILTER_BITS
        scores.append(np.clip((both - chance) / np.maximum(np.minimum(ones, ones_b) - chance, 1e-9), 0, 1).max())
    # Filters of the longer chain without a partner count as unlike.
    return float(np.sum(scores) / len(b))


def entropy_ranks(df: DataFrame, text: str) -> np.ndarray:
    """Rank of each entropy by its frequency over all windows of all texts, the rarest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ENTROPY_BINS, np.int64)
        for batch in batches:
            for t in batch["text"]:
                for data in blocks((t or "").encode()):
                    total += np.bincount(entropy_bins(data), minlength=ENTROPY_BINS)
        yield pd.DataFrame({"bin": np.arange(ENTROPY_BINS), "n": total})

    counts = df.select(F.col(text).alias("text")).mapInPandas(count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(ENTROPY_BINS, np.int64)
    for r in counts:
        total[r.bin] = r.n
    ranks = np.empty(ENTROPY_BINS, np.int64)
    ranks[np.lexsort((np.arange(ENTROPY_BINS), total))] = np.arange(ENTROPY_BINS)
    ranks[:WEAK_BINS] += ENTROPY_BINS
    return ranks


def in_order_with_next(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, text, range, ahead) dealt and sorted so that each text stands before the next one by descending key.

    Keys are cut into ranges.  The first row of each range also goes, marked
    `ahead`, behind the last row of the range before it; the first range
    follows the last.
    """
    spark = df.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(df.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or [0]))
    ranges = Bucketizer(splits=[-math.inf, *map(float, cuts), math.inf], inputCol="place", outputCol="range")
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # NULL keys come after all others, in a range below the first.
    rows = ranges.transform(rows.withColumn("place", F.coalesce(F.col("key").cast("double"), F.lit(-math.inf)))).drop("place")
    rows = rows.withColumn("range", F.when(F.col("key").isNull(), F.lit(-1.0)).otherwise(F.col("range")))
    firsts = rows.groupBy("range").agg(F.max("key").alias("first")).orderBy(F.desc("range")).collect()
    before = [(r["range"], r["first"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    borders = spark.createDataFrame(before, f"range double, first {df.schema[key].dataType.simpleString()}, before double")
    own, ahead = F.struct("range", F.lit(False).alias("ahead")), F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead"))
    placed = rows.join(F.broadcast(borders), "range").select(
        "key", "text", F.explode(F.when(F.col("key").eqNullSafe(F.col("first")), F.array(own, ahead)).otherwise(F.array(own))).alias("place")
    )
    placed = placed.select("key", "text", "place.range", "place.ahead")
    return placed.repartition("range").sortWithinPartitions("range", "ahead", F.desc_nulls_last("key"), F.xxhash64("text"))


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digests of every text and of its edited copy, with their likeness.

    The edited copy has its last half replaced by the beginning of the next
    text, by descending `key`; the first text follows the last.  Columns:
    `key`, n_chars, edited_sha256, fingerprint, edited_fingerprint (base 64),
    near_edited, near_next (0 to 1).  A NULL text is empty and has an empty
    digest.  Rows with equal keys follow each other by a hash of their text,
    NULL keys come last.  Keys are numbers.
    """
    ship_package(df.sparkSession)
    ranks = entropy_ranks(df, text)
    kind = df.schema[key].dataType.simpleString()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last = None  # range, ahead, key, text, digest
        for batch in batches:
            out = []
            for k, t, place, ahead in zip(batch["key"].astype(object), batch["text"], batch["range"], batch["ahead"], strict=True):
                if last and last[0] == place and last[1]:
                    continue
                own = digest(t.encode(), ranks)
                if last and last[0] == place:
                    half = len(last[3]) // 2
                    edited = (last[3][: len(last[3]) - half] + t[:half]).encode()
                    changed = digest(edited, ranks)
                    printed = [base64.b64encode(d.tobytes()).decode() for d in (last[4], changed)]
                    out.append((last[2], len(last[3]), hashlib.sha256(edited).hexdigest(), *printed, likeness(last[4], changed), likeness(last[4], own)))
                last = (place, ahead, None if pd.isna(k) else int(k), t, own)
            yield pd.DataFrame(out, columns=columns).astype({"key": "Int64"})

    compared = in_order_with_next(df, key, text).mapInPandas(
        compare, f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    return compared.withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with their likeness."""
    return fingerprints(documents(spark, data_dir))
