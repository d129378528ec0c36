"""Removal of passages that repeat anywhere in a corpus, behind a count-min prefilter.

A window is a run of `size` consecutive words of one document.  A word goes
when some window over it has already started earlier in the corpus.

1. Every task sketches its windows: a count-min row of 2**36 counters that
   stop at two, kept as the sorted list of counters in use.  The partial
   sketches are merged by range.  A counter is never below the true count, so
   a window whose counter is one occurs once.
2. The repeated counters are marked in a bitmap of bounded size, which every
   task reads.  A second pass groups exactly, by a 96-bit hash of their words,
   only the windows marked there.  Within a task only the earliest of equal
   windows travels, so a passage shared by a third of all documents reaches the
   shuffle a few times per task.
3. Each document collects the starts of its repeated windows and drops the
   words below them.

The bitmap has 16 bits per repeated counter and at most `MAX_BITMAP_BITS`.
Once a corpus fills it, more windows are grouped exactly; results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.hashing import window_hashes, word_hashes
from panelspark.llm.store import documents, stored
from panelspark.session import ship_package

WINDOW_WORDS = 20

CELL_BITS = 36
SHARD_BITS = 10
MIN_BITMAP_BITS, MAX_BITMAP_BITS = 1 << 16, 1 << 30
# Windows that a task holds before it hands on its partial result.
WINDOWS_AT_ONCE = 2_000_000


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted integers as 16-bit steps; the step 65535 moves on without standing for a value."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    skips, rest = np.divmod(steps, 65535)
    out = np.full(len(values) + int(skips.sum()), 65535, "<u2")
    out[np.cumsum(skips) + np.arange(len(values))] = rest
    return out.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, "<u2")
    return np.cumsum(steps, dtype=np.int64)[steps != 65535]


def at_most_twice(values: np.ndarray) -> np.ndarray:
    """Sorted `values` with every value kept once or twice."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[2:] = values[2:] != values[:-2]
    return values[keep]


def doc_windows(texts: list[bytes], size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document position and start word of every window; no window spans two documents."""
    words, counts = word_hashes(texts, seed)
    hashes = window_hashes(words, size, seed)
    doc = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = doc[: len(hashes)] == doc[size - 1 :]
    return hashes[inside], doc[: len(hashes)][inside], start[: len(hashes)][inside]


def groups_of(texts: list[bytes], n_bytes: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about `n_bytes` together, or one longer text."""
    first = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > n_bytes:
            yield first, i
            first, total = i, 0
        total += len(text)
    if first < len(texts):
        yield first, len(texts)


def encoded(texts: pa.Array) -> list[bytes]:
    return [(t or "").encode() for t in texts.to_pylist()]


def repeated_bitmap(df: DataFrame, text: str, size: int) -> np.ndarray:
    """Bitmap over the leading hash bits, with a bit set wherever a window may occur more than once."""
    low_bits = CELL_BITS - SHARD_BITS

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def partial(parts: list[np.ndarray]) -> pa.RecordBatch:
            cells = at_most_twice(np.concatenate(parts))
            cuts = np.searchsorted(cells, np.arange((1 << SHARD_BITS) + 1, dtype=np.uint64) << np.uint64(low_bits))
            used = np.flatnonzero(np.diff(cuts))
            packed = [pack_sorted(cells[cuts[s] : cuts[s + 1]] & np.uint64((1 << low_bits) - 1)) for s in used]
            return pa.record_batch({"shard": pa.array(used, pa.int32()), "cells": pa.array(packed, pa.binary())})

        held, n = [], 0
        for batch in batches:
            texts = encoded(batch.column(0))
            for a, b in groups_of(texts):
                held.append(doc_windows(texts[a:b], size, 0)[0] >> np.uint64(64 - CELL_BITS))
                n += len(held[-1])
                if n >= WINDOWS_AT_ONCE:
                    yield partial(held)
                    held, n = [], 0
        if n:
            yield partial(held)

    def merge(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by shard; a shard never holds more than its counters."""

        def repeated(shard: int, parts: list[np.ndarray]) -> pd.DataFrame:
            cells = np.sort(np.concatenate(parts))
            twice = np.unique(cells[1:][cells[1:] == cells[:-1]])
            return pd.DataFrame({"shard": [shard], "n": [len(twice)], "cells": [pack_sorted(twice)]})

        shard, parts, n = -1, [], 0
        for batch in rows:
            for s, packed in zip(batch["shard"], batch["cells"], strict=True):
                if s != shard and parts:
                    yield repeated(shard, parts)
                    parts, n = [], 0
                shard = s
                parts.append(unpack_sorted(packed))
                n += len(parts[-1])
                if n > 1 << 23:
                    parts = [at_most_twice(np.concatenate(parts))]
                    n = 0
        if parts:
            yield repeated(shard, parts)

    partials = df.select(text).mapInArrow(sketch, "shard int, cells binary")
    merged = stored(partials.repartition("shard").sortWithinPartitions("shard").mapInPandas(merge, "shard int, n long, cells binary"), "sketch")
    n = merged.agg(F.sum("n")).first()[0] or 0
    bits = min(max(1 << (16 * n).bit_length(), MIN_BITMAP_BITS), MAX_BITMAP_BITS)
    per_shard = bits >> SHARD_BITS

    def draw(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            pieces = []
            for packed in batch["cells"]:
                piece = np.zeros(per_shard, np.uint8)
                piece[unpack_sorted(packed) * per_shard >> low_bits] = 1
                pieces.append(np.packbits(piece).tobytes())
            yield pd.DataFrame({"shard": batch["shard"], "bits": pieces})

    bitmap = np.zeros((1 << SHARD_BITS, per_shard // 8), np.uint8)
    for row in merged.where("n > 0").mapInPandas(draw, "shard int, bits binary").toLocalIterator():
        bitmap[row.shard] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def repeated_windows(df: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(key, version, starts): where windows start that also start earlier; documents without any are left out."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(repeated_bitmap(df, text, size))
    kind = df.schema[key].dataType.simpleString()

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        shift = np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)

        def local(parts: list[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array, np.ndarray]]) -> pa.RecordBatch:
            """Marks what is repeated within the task; `known` needs no comparison with other tasks."""
            a, b, start = (np.concatenate([p[i] for p in parts]) for i in (0, 1, 4))
            keys, versions = (pa.concat_arrays([p[i] for p in parts]) for i in (2, 3))
            rank = pc.rank(keys, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
            version = versions.to_numpy()
            order = np.lexsort((start, version, rank, b, a))
            new = np.ones(len(order), bool)
            same = lambda *columns: np.logical_and.reduce([c[order[1:]] == c[order[:-1]] for c in columns])
            new[1:] = ~same(a, b)
            head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            known = np.zeros(len(order), bool)
            known[order] = (rank[order] != rank[head]) | (version[order] != version[head]) | (start[order] != start[head])
            return pa.record_batch(
                {"a": pa.array(a.view(np.int64)), "b": pa.array(b.astype(np.uint32).view(np.int32)), "key": keys, "version": versions, "start": pa.array(start, pa.int32()), "known": pa.array(known)}
            )

        held, n = [], 0
        for batch in batches:
            texts = encoded(batch.column(1))
            for first, last in groups_of(texts):
                a, doc, start = doc_windows(texts[first:last], size, 0)
                cell = a >> shift
                hit = np.flatnonzero(bitmap[cell >> np.uint64(3)] & (np.uint8(128) >> (cell & np.uint64(7)).astype(np.uint8)))
                if len(hit):
                    b = doc_windows(texts[first:last], size, 1)[0] >> np.uint64(32)
                    at = pa.array(first + doc[hit])
                    held.append((a[hit], b[hit], batch.column(0).take(at), batch.column(2).take(at), start[hit]))
                    n += len(hit)
                if n >= WINDOWS_AT_ONCE:
                    yield local(held)
                    held, n = [], 0
        if n:
            yield local(held)

    earliest = Window.partitionBy("a", "b", "known").orderBy("key", "version", "start")
    return (
        df.select(F.col(key).alias("key"), F.col(text).alias("text"), version(text).alias("version"))
        .mapInArrow(candidates, f"a long, b int, key {kind}, version long, start int, known boolean")
        # What is known to repeat only passes through; dealing it out by its place keeps hot passages apart.
        .withColumn("a", F.when(F.col("known"), F.xxhash64("key", "start")).otherwise(F.col("a")))
        .withColumn("rank", F.rank().over(earliest))
        .where("known or rank > 1")
        .groupBy("key", "version")
        .agg(F.collect_set("start").alias("starts"))
    )


def version(text: str) -> Column:
    """Tells apart rows that share a key but not their text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def remove_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """`df` (key and text only) without the words of passages that start earlier: `key`, text, n_words, n_removed.

    Earlier means in a row with a smaller key, or before in the same text.
    Rows with equal keys but different texts follow each other in a fixed
    order; wholly repeated rows count as one document and come out alike.  A
    NULL key comes first, a NULL text has no words.  Kept words are joined by
    one space.  Words are runs of characters other than space and the control
    characters 9 to 13.
    """
    ship_package(df.sparkSession)
    starts = repeated_windows(df, key, text, size).withColumnRenamed("key", "_key").withColumnRenamed("version", "_version")
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), version(text).alias("version"))
    joined = rows.join(starts, rows["key"].eqNullSafe(starts["_key"]) & (rows["version"] == starts["_version"]), "left")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def keep(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, repeated in zip(texts, starts, strict=True):
            words = (text or "").encode().split()
            cover = np.zeros(len(words) + 1, np.int64)
            if repeated is not None:
                cover[repeated] += 1
                cover[np.asarray(repeated) + size] -= 1
            kept = [w for w, c in zip(words, np.cumsum(cover).tolist(), strict=False) if not c]
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return joined.select(F.col("key").alias(key), keep("text", "starts").alias("kept")).select(key, "kept.*")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 20 words seen earlier: doc_id, n_words, n_removed, kept_sha256."""
    cleaned = remove_repeated_passages(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
