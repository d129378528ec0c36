"""Approximate nearest neighbours by a forest of random-projection trees.

A tree halves the vectors at the median of a random projection, then each half
at that of the next one, down to its leaves.  The medians come from a bounded
sample; every vector is put into a leaf of every tree.

A query knows from a few reference vectors how similar its neighbours are about
to be.  For neighbours of that similarity, a projection tells how likely they
lie on either side of a split, and so how likely in a node.  One priority queue
holds the nodes of all trees, and always opens the likeliest.  The search ends
when the opened leaves hold a neighbour with the probability asked for.  Tight
groups take a leaf or two, while vectors without any structure need most of the
leaves, because no projection tells where their neighbours are.

Queries meet the vectors of their leaves there, leaf by leaf, and all of these
are ranked by their exact inner products.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.store import stored
from panelspark.session import ship_package
from panelspark.sources.panel import read_table

TREES = 3
RECALL = 0.96
# Expected size of the sample that splits are fitted on, and how many of its vectors a leaf has at least.
SAMPLE_ROWS = 1 << 16
LEAF_SAMPLE = 32
REFERENCES = 2048
# Leaves with more vectors are searched in blocks of about this size.
BLOCK_ROWS = 1 << 15
SCORES_AT_ONCE = 1 << 22
# Scores closer than this share of the largest may change places when summed in another order.
ROUNDING = 1e-12


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of `width` components as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of the rows of `a` and `b` one by one, summed from the first component to the last."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total


@dataclass
class Forest:
    """Splits of all trees.  Level l of a tree has one direction and 2**l medians."""

    longest: float
    directions: np.ndarray
    medians: list[list[np.ndarray]]
    means: np.ndarray
    spreads: np.ndarray
    references: np.ndarray
    reference_keys: list

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors with one more component: the nearest of them have the largest inner products."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0.0, 1.0 - (scaled**2).sum(axis=1)))
        return np.column_stack([scaled, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves of later trees have larger numbers."""
        lifted = self.lifted(vectors)
        found = np.zeros((len(self.directions), len(vectors)), np.int64)
        for tree, directions in enumerate(self.directions):
            for level, direction in enumerate(directions):
                found[tree] = 2 * found[tree] + (lifted @ direction > self.medians[tree][level][found[tree]])
            found[tree] += tree << self.depth
        return found

    def opened(self, query: np.ndarray, similarity: float, sizes: np.ndarray, recall: float, least: int) -> list[int]:
        """Leaves to search for one unit vector: the likeliest first, until they hold a neighbour with probability `recall`.

        At least `least` vectors of one tree are among them, if there are so many.
        """
        places = self.directions @ query
        expected = self.means + similarity * (places - self.means)
        width = np.maximum(self.spreads * math.sqrt(2 * (1 - similarity**2)), 1e-9)
        missed, held, leaves = [1.0] * len(places), [0] * len(places), []
        queue = [(-1.0, tree, 0, 0) for tree in range(len(places))]
        while queue and (1 - math.prod(missed) < recall or max(held) < least):
            chance, tree, level, node = heapq.heappop(queue)
            if level == self.depth:
                leaves.append((tree << self.depth) + node)
                missed[tree] = max(0.0, missed[tree] + chance)
                held[tree] += int(sizes[leaves[-1]])
                continue
            above = (1 + math.erf((expected[tree, level] - self.medians[tree][level][node]) / width[tree, level])) / 2
            heapq.heappush(queue, (chance * (1 - above), tree, level + 1, 2 * node))
            heapq.heappush(queue, (chance * above, tree, level + 1, 2 * node + 1))
        return leaves


def fitted(sample: np.ndarray, keys: list, longest: float, rows: int, trees: int, seed: int) -> Forest:
    """A forest for `rows` vectors, split at the medians of a sample of them."""
    wanted = math.log2(max(1.0, math.sqrt(rows) / 4))
    depth = max(0, min(round(wanted), int(math.log2(max(1, len(sample) // LEAF_SAMPLE)))))
    random = np.random.default_rng(seed)
    directions = random.normal(size=(trees, depth, sample.shape[1] + 1))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    chosen = random.permutation(len(sample))[:REFERENCES]
    forest = Forest(longest, directions, [], np.zeros((trees, depth)), np.ones((trees, depth)), np.empty(0), [keys[i] for i in chosen])
    lifted = forest.lifted(sample)
    forest.references = lifted[chosen, :-1]
    for tree in range(trees):
        places, node, medians = lifted @ directions[tree].T, np.zeros(len(sample), np.int64), []
        for level in range(depth):
            medians.append(np.array([np.median(part) if len(part := places[node == i, level]) else 0.0 for i in range(1 << level)]))
            node = 2 * node + (places[:, level] > medians[-1][node])
        forest.medians.append(medians)
        if len(sample):
            forest.means[tree], forest.spreads[tree] = places.mean(axis=0), places.std(axis=0)
    return forest


def usable(vector: str, width: int) -> Column:
    """True for vectors of `width` finite components that are not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == width) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def searches(queries: DataFrame, forest: Forest, rows: int, sizes: np.ndarray, k: int, recall: float) -> DataFrame:
    """(leaf, probe, vector): each query once for every leaf that it opens."""
    width, nearest = forest.references.shape[1], max(1, math.ceil(k * len(forest.references) / rows))
    number = {key: i for i, key in enumerate(forest.reference_keys)}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), width)
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            similar = units @ forest.references.T
            for i, key in enumerate(batch.column(0).to_pylist()):
                if key in number:
                    similar[i, number[key]] = -1.0
            place = similar.shape[1] - min(nearest, similar.shape[1])
            near = np.clip(np.partition(similar, place, axis=1)[:, place], 0.0, 0.9999)
            lifted = np.column_stack([units, np.zeros(len(units))])
            leaves = [forest.opened(q, float(s), sizes, recall, k + 1) for q, s in zip(lifted, near, strict=True)]
            again = pa.array(np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]))
            leaf = pa.array([x for found in leaves for x in found], pa.int64())
            yield pa.record_batch({"leaf": leaf, "probe": batch.column(0).take(again), "vector": batch.column(1).take(again)})

    kinds = dict(queries.dtypes)
    return queries.select("probe", "vector").mapInArrow(route, f"leaf long, probe {kinds['probe']}, vector {kinds['vector']}")


def nearest_in_leaf(vectors: pa.Table, queries: pa.Table, k: int, width: int) -> pa.Table:
    """(probe, found): the `k` best vectors of one leaf for each of its queries, as (minus score, key)."""
    keys, rows, probes = vectors["key"].to_pylist(), matrix(vectors["vector"], width), matrix(queries["vector"], width)
    found = []
    step = max(1, SCORES_AT_ONCE // max(1, len(rows)))
    for first in range(0, len(probes) if len(rows) else 0, step):
        part = probes[first : first + step]
        scores = part @ rows.T
        if len(rows) > k:
            # Sums in another order may differ in the last bits, so close calls stay in.
            bound = np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k]
            probe, row = np.nonzero(scores >= (bound - ROUNDING * np.abs(scores).max(axis=1))[:, None])
        else:
            probe, row = (x.ravel() for x in np.indices(scores.shape))
        exact = inner_products(part[probe], rows[row])
        cuts = np.searchsorted(probe, np.arange(len(part) + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            best = sorted((-s, keys[r]) for s, r in zip(exact[a:b].tolist(), row[a:b].tolist(), strict=True))[:k]
            found.append([{"minus": s, "key": key} for s, key in best])
    held = queries["probe"] if found else queries["probe"].slice(0, 0)
    return pa.table({"probe": held, "found": pa.array(found, pa.list_(pa.struct([("minus", pa.float64()), ("key", vectors.schema.field("key").type)])))})


def neighbours(
    df: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, recall: float = RECALL, trees: int = TREES, seed: int = 5
) -> DataFrame:
    """(query_id, rank, `key`, score): for each row where `queries` holds, the `k` other rows with the largest inner products.

    Ranks start at 1; ties go to the smaller key.  `recall` is the share of
    true neighbours to expect.  Scores are exact, in double precision.  Rows
    with a NULL key, or whose vector is NULL, zero, of another length than most,
    or holds NULL or non-finite components, take no part.  Rows that repeat a
    key and its vector count once.  Of equal vectors only
    those with the k + 1 smallest keys can be among anyone's neighbours, so no
    more are searched, however many there are.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    usual = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual.width if usual else 0
    rows = rows.where(usable("vector", width))

    first = Window.partitionBy("vector").orderBy("key")
    known = stored(rows.select("key", "vector").withColumn("place", F.dense_rank().over(first)).where(F.col("place") <= k + 1).drop("place"), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    n, longest = known.agg(F.count("*"), F.max(length)).first()
    asking = stored(rows.where("asks").select("key", "vector"), "queries")
    probes = asking.groupBy("vector").agg(F.min("key").alias("probe"))

    share = min(1.0, SAMPLE_ROWS / max(1, n))
    sample = known.where(F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 20)) < F.lit(math.ceil(share * (1 << 20)))).toArrow()
    forest = fitted(matrix(sample["vector"], max(1, width)), sample["key"].to_pylist(), longest or 1.0, n, trees, seed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaves in forest.leaves(matrix(batch.column(1), width)):
                yield pa.record_batch({"leaf": pa.array(leaves), "key": batch.column(0), "vector": batch.column(1)})

    kinds = dict(known.dtypes)
    index = known.mapInArrow(assign, f"leaf long, key {kinds['key']}, vector {kinds['vector']}")
    sizes = np.zeros(trees << forest.depth, np.int64)
    for r in index.groupBy("leaf").count().collect():
        sizes[r.leaf] = r["count"]

    blocks = -(-(n >> forest.depth) // BLOCK_ROWS) or 1
    index = index.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    opened = searches(probes, forest, max(1, n), sizes, k, recall).withColumn("block", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))
    best = index.groupBy("leaf", "block").cogroup(opened.groupBy("leaf", "block")).applyInArrow(
        lambda vectors, searching: nearest_in_leaf(vectors, searching, k + 1, width), f"probe {kinds['key']}, found array<struct<minus: double, key: {kinds['key']}>>"
    )

    # Each tree may report a vector once, so this many hold the best k + 1.
    merged = F.array_distinct(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, (k + 1) * trees))
    answers = stored(best.groupBy("probe").agg(F.slice(merged, 1, k + 1).alias("found")).join(probes, "probe").select("vector", "found"), "neighbours")
    others = F.filter("found", lambda x: x["key"] != F.col("query_id"))
    ranked = asking.withColumnRenamed("key", "query_id").distinct().join(answers, "vector").select("query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "near"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("near.key").alias(key), (-F.col("near.minus")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for those whose vec_id is divisible by 20."""
    return neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
