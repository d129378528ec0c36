"""Near duplicates: exact Jaccard join of word-shingle sets by universe partition.

Two sets whose Jaccard similarity reaches a threshold differ in few elements,
at most H for their size.  Elements are hashed into segments.  If two sets
differ in at most H elements, then with H + 1 segments they agree on one of
them entirely (pigeonhole).  A segment may also be allowed one differing
element; it then counts twice, and is indexed with each of its elements left
out in turn.  Sets that share an indexed segment are compared exactly.

For each band of sizes, the number of such one-deletion segments is chosen by
cost: more of them mean more index rows, but larger segments, which unrelated
sets share less often.  The number of sets in the band weighs one against the
other, so chance matches do not grow with the square of the corpus.

Groups of near copies can be large, and listing their pairs would take the
square of their size.  Documents with equal sets are one node.  First every node
is compared only with the most connected node of each segment it shares, which
joins most of a group.  After that only pairs in different components are
looked at.  Sketches that never overstate a difference rule out nearly all of
these: the parity of the elements in each of 512 cells within the join, and then
their number in each cell, which also tells long texts apart.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.components import components
from panelspark.llm.hashing import mix, window_hashes, word_hashes
from panelspark.llm.store import documents, stored
from panelspark.operators.joins import bounded_broadcast
from panelspark.session import ship_package

BAND_RATIO = 1.35
BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(max(BANDS[-1] + 1, math.ceil(BANDS[-1] * BAND_RATIO)))

# What comparing two sets' sketches costs, against one index row.
PAIR_COST = 0.02

PARITY_WORDS = 8
CELLS = 64 * PARITY_WORDS
PARITY = [f"p{i}" for i in range(PARITY_WORDS)]
BYTES_AT_ONCE = 1 << 22


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `size` words, A-Z in lower case.

    A text with fewer words gives one hash of them all; without words, none.
    """
    at = 0
    while at < len(texts):
        part, total = [], 0
        while at < len(texts) and (not part or total < BYTES_AT_ONCE):
            part.append((texts[at] or "").encode().lower())
            total += len(part[-1])
            at += 1
        words, counts = word_hashes(part)
        runs, first = window_hashes(words, size), 0
        for n in counts.tolist():
            yield np.unique(runs[first : first + n - size + 1] if n >= size else window_hashes(words[first : first + n], n) if n else runs[:0])
            first += n


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name of the set."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def max_difference(total: int, percent: int) -> int:
    """Most elements in which two sets of `total` elements together may differ at the threshold."""
    return total * (100 - percent) // (100 + percent)


def allocate(band: int, n_sets: int, percent: int) -> tuple[int, int, int]:
    """(segments, one-deletion segments, spare) for the sets of a size band, at least cost in index rows and chance matches.

    `spare` segments more than the pigeonhole needs let a set leave out as many empty ones.
    """
    largest = BANDS[band + 1] - 1
    needed = max_difference(largest + largest * 100 // percent, percent) + 1
    if needed == 1:
        return 0, 0, 0

    def plan(doubled: int) -> tuple[int, int, int]:
        empty = (needed - doubled) * math.exp(-BANDS[band] / (needed - doubled))
        spare = math.ceil(empty + 4 * math.sqrt(empty))
        return needed - doubled + spare, doubled, spare

    def cost(doubled: int) -> float:
        segments, _, _ = plan(doubled)
        each = BANDS[band] / segments
        return n_sets * (segments + doubled * each) + PAIR_COST * n_sets**2 / 2 * segments * math.exp(-4 * each)

    return plan(min(range(needed // 2 + 1), key=cost))


def index_entries(shingles: np.ndarray, percent: int, plan: dict[int, tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the set's segments in its own size band and those of smaller partners, and which of them are whole.

    Unrelated sets agree mostly on empty segments.  A set leaves those out
    if the others suffice for the pigeonhole; then they do for any partner.
    """
    entries, whole = [], []
    smallest = -(-len(shingles) * percent // 100)
    for band in range(bisect_right(BANDS, smallest) - 1, bisect_right(BANDS, len(shingles))):
        segments, doubled, spare = plan.get(band, (0, 0, 0))
        if not segments:
            continue
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)])
        # Hashes are sorted, and segments are ranges of them.
        cuts = np.searchsorted(segment, np.arange(segments + 1))
        sizes = np.diff(cuts)
        content = sums[cuts[1:]] - sums[cuts[:-1]]
        names = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 48))
        owner = segment[: cuts[doubled]]
        short = content[owner] - shingles[: cuts[doubled]]
        # A one-deletion segment counts twice, and may match an empty one if it has a single element.
        idle = 2 * np.count_nonzero(sizes[:doubled] <= 1) + np.count_nonzero(sizes[doubled:] == 0)
        full, rest = (sizes > 0, sizes[owner] > 1) if idle <= spare else (sizes >= 0, owner >= 0)
        entries += [mix(content ^ names)[full], mix(short ^ names[owner])[rest]]
        whole += [np.ones(len(entries[-2]), bool), np.zeros(len(entries[-1]), bool)]
    return (np.concatenate(entries), np.concatenate(whole)) if entries else (shingles[:0], np.zeros(0, bool))


def described(df: DataFrame, size: int) -> DataFrame:
    """(key, n_shingles, node, cells, parity) for rows (key, text); node is NULL for texts without words.

    `cells` has the number of shingles in each cell, up to 255, as bytes.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, cells, parity = [], [], [], np.zeros((batch.num_rows, PARITY_WORDS), np.int64)
            for i, shingles in enumerate(shingle_sets(batch.column(1).to_pylist(), size)):
                nodes.append(node_of(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                counts = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=CELLS)
                cells.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
                parity[i] = np.packbits((counts & 1).astype(np.uint8)).view(np.int64)
            columns = {"key": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()), "cells": pa.array(cells, pa.binary())}
            yield pa.record_batch(columns | {p: pa.array(parity[:, i]) for i, p in enumerate(PARITY)})

    kind = df.schema["key"].dataType.simpleString()
    return df.select("key", "text").mapInArrow(describe, f"key {kind}, n_shingles long, node long, cells binary, " + ", ".join(f"{p} long" for p in PARITY))


def shared_segments(df: DataFrame, size: int, percent: int, plan: dict[int, tuple[int, int, int]]) -> DataFrame:
    """(segment, node, whole) for segments that different nodes have in common."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            held, nodes = [], []
            for shingles in shingle_sets(batch.column(0).to_pylist(), size):
                node = node_of(shingles)
                if len(shingles) and node not in seen:
                    seen.add(node)
                    held.append(index_entries(shingles, percent, plan))
                    nodes.append(np.full(len(held[-1][0]), node))
            if held:
                entries, whole = (np.concatenate(x) for x in zip(*held, strict=True))
                yield pa.record_batch({"segment": pa.array(entries.view(np.int64)), "node": pa.array(np.concatenate(nodes)), "whole": pa.array(whole)})

    together = Window.partitionBy("segment")
    entries = df.select("text").mapInArrow(index, "segment long, node long, whole boolean")
    shared = entries.withColumns({"low": F.min("node").over(together), "high": F.max("node").over(together)}).where("low <> high")
    return shared.groupBy("segment", "node").agg(F.max("whole").alias("whole"))


def may_link(a: str, b: str, percent: int) -> Column:
    """False only if sizes or parity sketches prove that two sets are below the threshold."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum((F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITY[1:]), F.bit_count(F.col(f"{a}.p0").bitwiseXOR(F.col(f"{b}.p0"))))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (differing * (100 + percent) <= (n + m) * (100 - percent))


def linked(pairs: DataFrame, df: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the node pairs (a, b) whose sets reach the threshold, by comparing the sets themselves."""

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, CELLS).astype(np.int16) for c in ("cells_a", "cells_b"))
            yield batch.loc[np.abs(x - y).sum(axis=1) * (100 + percent) <= batch["total"].to_numpy() * (100 - percent), ["a", "b"]]

    a, b = (nodes.select(F.col("node").alias(c), F.col("cells").alias(f"cells_{c}"), F.col("n_shingles").alias(f"n_{c}")) for c in "ab")
    counted = pairs.join(a, "a").join(b, "b").select("a", "b", "cells_a", "cells_b", (F.col("n_a") + F.col("n_b")).alias("total"))
    pairs = stored(counted.mapInPandas(close, "a long, b long"), "close")
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    needed = bounded_broadcast(stored(needed.join(nodes, "node").select("node", "key"), "compared"))
    texts = df.join(needed, df["key"].eqNullSafe(needed["key"])).select("node", "text")

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A key may stand for several texts: only the one that the node was made from is kept."""
        for batch in batches:
            same = [len(s) > 0 and node_of(s) == node for s, node in zip(shingle_sets(batch["text"].tolist(), size), batch["node"], strict=True)]
            yield batch[same]

    texts = stored(texts.mapInPandas(name, "node long, text string").dropDuplicates(["node"]), "texts")
    left, right = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reached = []
            for a, b in zip(shingle_sets(batch["text_a"].tolist(), size), shingle_sets(batch["text_b"].tolist(), size), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                reached.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.loc[reached, ["a", "b"]]

    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long"), "linked")


def near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(`key`, n_shingles, component_id) for every row: which texts near copies join, directly or through others.

    Two texts are linked when the Jaccard similarity of their sets of
    `words`-word shingles is at least `percent` / 100.  component_id is the
    smallest key of the component.  A NULL or empty text, or one without words,
    has no shingles and its own key as component.  NULL keys never name a
    component that has another key.  Sets are told apart by 64-bit hashes.
    """
    ship_package(df.sparkSession)
    df = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described_docs = stored(described(df, words), "documents")
    docs = described_docs.select("key", "n_shingles", "node")
    nodes = stored(
        described_docs.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), *(F.first(c).alias(c) for c in ["n_shingles", "cells", *PARITY])), "nodes"
    )
    band = F.lit(-1) + sum((F.col("n_shingles") >= first).cast("int") for first in BANDS[:64])
    plan = {r.band: allocate(r.band, r["count"], percent) for r in nodes.groupBy(band.alias("band")).count().collect()}
    shared = stored(shared_segments(df, words, percent, plan), "shared")

    # Every node against the most connected node of each of its segments.
    degree = shared.groupBy("node").count()
    hubs = shared.join(degree, "node").groupBy("segment").agg(F.max(F.struct("count", "node"))["node"].alias("hub"))
    spokes = shared.join(hubs, "segment").where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    known = nodes.select("node", "n_shingles", *PARITY)
    pairs = spokes.alias("s").join(known.alias("x"), F.col("s.a") == F.col("x.node")).join(known.alias("y"), F.col("s.b") == F.col("y.node"))
    first = linked(stored(pairs.where(may_link("x", "y", percent)).select("a", "b"), "pairs"), df, nodes, words, percent)

    # What remains are links between different components.
    joined = components(first)
    segment = Window.partitionBy("segment")
    rows = shared.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rows = rows.withColumns({"low": F.min("root").over(segment), "high": F.max("root").over(segment)}).where("low <> high").drop("low", "high")
    rows = stored(rows.join(known, "node"), "apart")
    x, y = rows.alias("x"), rows.alias("y")
    apart = (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root")) & (F.col("x.whole") | F.col("y.whole"))
    pairs = x.join(y, (F.col("x.segment") == F.col("y.segment")) & apart & may_link("x", "y", percent))
    pairs = stored(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "pairs")
    roots = components(first.union(linked(pairs, df, nodes, words, percent)))

    named = nodes.select("node", "key").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = stored(named, "named")
    smallest = stored(named.groupBy("root").agg(F.min("key").alias("component_id")), "smallest")
    component = stored(named.join(smallest, "root").select("node", "component_id"), "components")
    result = docs.join(component, "node", "left")
    return result.select(F.col("key").alias(key), "n_shingles", F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def without_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """`df` with one row of each group of near copies, the one with the smallest key; all columns unchanged.

    Rows that repeat that key stay with it.
    """
    groups = near_copies(df, key, text, words, percent)
    dropped = stored(groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_key")).distinct(), "dropped")
    return df.join(bounded_broadcast(dropped), F.col(key) == F.col("_key"), "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy components of all documents at a similarity of 0.85 in 4-word shingles: doc_id, n_shingles, component_id."""
    return near_copies(documents(spark, data_dir), words=4, percent=85)
