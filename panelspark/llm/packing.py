"""Packing token sequences by hierarchical best fit.

Each task tokenises its documents, cuts those longer than a sequence into
pieces, and packs the pieces best-fit, longest first.  Nearly full sequences
are finished there.  Underfull ones travel up a tree: a few tasks' leftovers
meet in one group and are packed again, whole sequences being the items, until
one group is left.

What travels is bounded.  After a best-fit round any two sequences of a task
together exceed the capacity, so at most one of them is less than half full,
and a later round can merge no more pairs than it receives such small ones.  A
task therefore passes on its emptiest sequences, one for each task of the next
group and one more; the others are finished.  No piece is ever dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.store import documents, stored
from panelspark.llm.tokens import ByteBpe, tokenizer_folder
from panelspark.session import ship_package

CAPACITY = 1024
END_ID = 2
NEARLY_FULL = 1 / 64
FAN_IN = 8
# Pieces packed together in a task, which bounds its memory.
ITEMS_AT_ONCE = 500_000

PIECES = "piece int, start long, length long, ids_crc32 long, bin long, offset long, filled long, node int"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Best-fit decreasing: bin and offset of each item, and how far each bin is filled.

    Each item goes into the fullest bin that still holds it.  `open_bins` has
    the bins by free space, and the bits of `spaces` tell which are in use.
    """
    bins, offsets, filled = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = spaces >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            b = open_bins[free].pop()
            if not open_bins[free]:
                spaces ^= 1 << free
        else:
            free, b = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = b, filled[b]
        filled[b] += n
        if free > n:
            open_bins[free - n].append(b)
            spaces |= 1 << (free - n)
    return bins, offsets, filled


def to_pass_on(filled: np.ndarray, capacity: int) -> np.ndarray:
    """Which bins a later round may still merge: the emptiest underfull ones."""
    chosen = np.zeros(len(filled), bool)
    chosen[np.argsort(filled, kind="stable")[: FAN_IN + 1]] = True
    return chosen & (filled < capacity * (1 - NEARLY_FULL))


def piece_bounds(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than the capacity."""
    first = n_ids % capacity or min(n_ids, capacity)
    return [(0, first)] + [(s, capacity) for s in range(first, n_ids, capacity)]


def pack_texts(df: DataFrame, key: str, text: str, capacity: int, end_id: int, folder: str) -> DataFrame:
    """Pieces of every row, packed within each task; `node` is NULL where the bin is finished."""
    ship_package(df.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, task, made = ByteBpe(folder), TaskContext.get().partitionId(), 0

        def packed(keys: list, pieces: list) -> pd.DataFrame:
            nonlocal made
            out = pd.DataFrame(pieces, columns=["piece", "start", "length", "ids_crc32"])
            bins, out["offset"], filled = best_fit(out["length"].to_numpy(), capacity)
            filled = np.array(filled)
            out["bin"], out["filled"] = (task << 33) + made + bins, filled[bins]
            out["node"] = pd.array(np.where(to_pass_on(filled, capacity)[bins], task, -1), "Int32")
            made += len(filled)
            out.insert(0, key, pd.Series(keys, dtype=object))
            return out

        keys, pieces = [], []
        for batch in batches:
            for doc, content in zip(batch["key"], batch["text"], strict=True):
                ids = memoryview(bpe.encode(content or "") + end)
                for i, (start, length) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    keys.append(None if pd.isna(doc) else doc)
                    pieces.append((i, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                if len(pieces) >= ITEMS_AT_ONCE:
                    yield packed(keys, pieces)
                    keys, pieces = [], []
        if pieces:
            yield packed(keys, pieces)

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(pack, f"`{key}` {kind}, {PIECES}")


def merge_leftovers(left: DataFrame, capacity: int) -> DataFrame:
    """Packs bins (origin, bin, shift, filled, node) again and again up the tree: origin, bin, shift."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        bins = rows.drop_duplicates("bin").sort_values(["filled", "bin"], ascending=[False, True]).reset_index(drop=True)
        into, offset, filled = best_fit(bins["filled"].to_numpy(), capacity)
        filled = np.array(filled)
        first = bins["bin"].groupby(into).first().to_numpy()
        at = pd.Index(bins["bin"]).get_indexer(rows["bin"])
        target = into[at]
        return pd.DataFrame(
            {
                "origin": rows["origin"],
                "bin": first[target],
                "shift": rows["shift"].to_numpy() + offset[at],
                "filled": filled[target],
                "node": np.where(to_pass_on(filled, capacity)[target], rows["node"], -1),
            }
        )

    finished = []
    while True:
        nodes = left.agg(F.max("node")).first()[0]
        if nodes is None:
            break
        merged = left.withColumn("node", F.floor(F.col("node") / FAN_IN).cast("int")).groupBy("node")
        merged = stored(merged.applyInPandas(merge, left.schema), "merged-bins")
        if nodes < FAN_IN:
            finished.append(merged)
            break
        finished.append(merged.where("node < 0"))
        left = merged.where("node >= 0")
    return reduce(DataFrame.unionAll, finished, left.limit(0)).select("origin", F.col("bin").alias("into"), "shift")


def pack(
    df: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = END_ID, tokenizer_dir: str | None = None
) -> DataFrame:
    """Packs every row's token ids, each followed by `end_id`, into sequences of at most `capacity` ids.

    One row per piece: `key`, piece (from 0), start (ids of the document before
    it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), sequence_id, offset (its place there, without gaps).  A NULL
    text counts as empty and still gets its end id.  Repeated rows are packed
    as often as they occur; an empty table gives no sequence.
    """
    pieces = stored(pack_texts(df, key, text, capacity, end_id, tokenizer_folder(tokenizer_dir)), "pieces")
    left = pieces.where("node >= 0").select(F.col("bin").alias("origin"), "bin", F.lit(0).cast("long").alias("shift"), "filled", "node").distinct()
    moved = merge_leftovers(left, capacity)
    return pieces.join(moved, pieces["bin"] == moved["origin"], "left").select(
        key,
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids, one row per piece."""
    return pack(documents(spark, data_dir))
