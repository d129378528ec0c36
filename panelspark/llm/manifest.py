"""Merkle manifest of a dataset: one root hash, and a proof for every row.

The rows of a group (a language) are the leaves of a tree, ordered by key.
Every `RUN` consecutive nodes are hashed into one, until one is left; the roots
of all groups are the leaves of a last tree of the same kind.  A row's proof
holds its siblings on the way to the root.  Whoever has the root can tell from
row and proof alone whether the row is unchanged.

A tree is built in aligned blocks of `BLOCK` leaves.  A builder appends each
node of its block to a log as soon as all below it are there, which is
postorder.  In that order the position of a node follows from its place in the
tree and the sizes of the subtrees before it, so builders and proofs find
children and siblings without any index.  The roots of blocks are the leaves of
the next tier of blocks; a few tiers are enough for any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.llm.store import documents, stored
from panelspark.session import ship_package

RUN = 8
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# One step of a proof: the siblings before and after the node, as concatenated digests.
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, `-` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def nodes_before(leaves: int) -> int:
    """Number of nodes that are complete after so many leaves of a large tree."""
    digits, rest = 0, leaves
    while rest:
        rest, digit = divmod(rest, RUN)
        digits += digit
    return (RUN * leaves - digits) // (RUN - 1)


def position(level: int, index: int, leaves: int) -> int:
    """Where the log of a block with so many leaves has node `index` of a level."""
    end = (index + 1) * RUN**level
    if end <= leaves:
        return nodes_before(end - 1) + level
    # Nodes that lack leaves are closed last, from the lowest level up.
    lowest = next(low for low in range(1, level + 1) if leaves % RUN**low)
    return nodes_before(leaves) + level - lowest


def children(level: int, index: int, leaves: int) -> range:
    """Indexes, one level below, of the nodes under node `index` of a level."""
    below = -(-leaves // RUN ** (level - 1))
    return range(RUN * index, min(RUN * (index + 1), below))


def levels_above(leaves: int, total: int) -> int:
    """Levels that a builder adds to a block of a tree with `total` leaves: all of a block's, or as many as lead to one node."""
    if total > BLOCK:
        return BLOCK_LEVELS
    return next(level for level in range(BLOCK_LEVELS + 1) if leaves <= RUN**level)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def append_log(leaves: list[str], total: int) -> list[str]:
    """All nodes of a block, in the order in which they are complete; the last one is its root."""
    log, n, height = [], len(leaves), levels_above(len(leaves), total)

    def close(level: int, index: int) -> None:
        log.append(digest("".join(log[position(level - 1, i, n)] for i in children(level, index, n))))

    for i, leaf in enumerate(leaves, 1):
        log.append(leaf)
        for level in range(1, height + 1):
            if i % RUN**level:
                break
            close(level, i // RUN**level - 1)
    for level in range(1, height + 1):
        if n % RUN**level:
            close(level, n // RUN**level)
    return log


def proofs(log: list[str], leaves: int, total: int, above: list[dict]) -> Iterator[list[dict]]:
    """The proof of each leaf of a block: its siblings within the block, then the steps `above` the block."""
    height, runs = levels_above(leaves, total), {}
    for leaf in range(leaves):
        path, index = [], leaf
        for level in range(1, height + 1):
            parent, place = divmod(index, RUN)
            if (level, parent) not in runs:
                runs[level, parent] = [log[position(level - 1, i, leaves)] for i in children(level, parent, leaves)]
            run = runs[level, parent]
            path.append({"before": "".join(run[:place]), "after": "".join(run[place + 1 :])})
            index = parent
        yield path + above


def folded(leaf: str, proof: list[dict]) -> str:
    """The root that follows from a leaf and its proof."""
    for step in proof:
        leaf = digest(step["before"] + leaf + step["after"])
    return leaf


def numbered(rows: DataFrame) -> DataFrame:
    """`rows` (name, key, hash, ...) with `tree`, the number of the name, and the leaf's number `at` among the `total` of its tree.

    Tasks hold ranges of the order, and count their rows for each name; sums of
    these counts give the rest.  There are as many trees as names, a small number.
    """
    order = ["name", "key", "hash"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "ordered-leaves")
    parts = stored(placed.groupBy("name", "part").agg(F.count("*").alias("n"), F.min("place").alias("first")), "leaf-counts")
    names = parts.select("name").distinct().withColumn("tree", F.row_number().over(Window.orderBy("name")) - F.lit(1).cast("long"))
    tree = Window.partitionBy("name")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.withColumns({"shift": before - F.col("first"), "total": F.sum("n").over(tree)}).alias("o")
    offsets = offsets.join(names.alias("n"), F.col("o.name").eqNullSafe(F.col("n.name"))).select("o.name", "o.part", "shift", "total", "tree")
    joined = placed.alias("p").join(offsets.alias("o"), F.col("p.name").eqNullSafe(F.col("o.name")) & (F.col("p.part") == F.col("o.part")))
    return joined.select("p.*", "tree", (F.col("place") + F.col("shift")).alias("at"), "total").drop("part", "place")


@F.pandas_udf(T.ArrayType(T.StringType()))
def block_log(leaves: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([append_log(list(x), n) for x, n in zip(leaves, total, strict=True)])


def tiers(leaves: DataFrame, *carried: str) -> list[DataFrame]:
    """Tables of blocks (tree, block, total, leaves, log), from the leaves (tree, at, total, hash) up to one block for each tree."""
    found, largest = [], leaves.agg(F.max("total")).first()[0] or 0
    while True:
        members = F.sort_array(F.collect_list(F.struct("at", "hash", *(carried if not found else ()))))
        blocks = leaves.groupBy("tree", "total", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("leaves"))
        found.append(stored(blocks.withColumn("log", block_log("leaves.hash", "total")), "blocks"))
        if largest <= BLOCK:
            return found
        largest = -(-largest // BLOCK)
        leaves = found[-1].select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"), F.element_at("log", -1).alias("hash"))


def steps_above(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    """(tree, at, above): the proof of each leaf of the blocks, given that of the blocks themselves."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                paths = list(proofs(r["log"], len(r["ats"]), r["total"], r["above"]))
                yield pa.record_batch({"tree": pa.array([r["tree"]] * len(paths)), "at": pa.array(r["ats"]), "above": pa.array(paths, pa.list_(STEP))})

    joined = blocks.withColumn("above", F.array().cast(PROOF)) if above is None else blocks.join(above, ["tree", "block"])
    return joined.select("tree", "total", "log", F.col("leaves.at").alias("ats"), "above").mapInArrow(expand, f"tree long, at long, above {PROOF}")


def manifest(df: DataFrame, key: str, group: str, leaf: Column, claimed: Column | None = None) -> DataFrame:
    """(`key`, leaf, subroot, root, proof, folded_root) for every row of `df`.

    `leaf` is the digest of a row, subroot the root of its `group`.  `proof` is
    a list of steps; hashing `before`, node and `after` of each in turn leads
    from the leaf to the root.  folded_root is what `claimed`, another digest of
    the row, leads to (by default the leaf): the root exactly if both are equal.

    Leaves are ordered by key, NULL first, and those of one key by their digest.
    Groups are ordered by name, NULL first.  Repeated rows are leaves of their
    own.  An empty table has no rows and no root.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(F.col(group).alias("name"), F.col(key).alias("key"), leaf.alias("hash"), (leaf if claimed is None else claimed).alias("claimed"))
    leaves = numbered(stored(rows, "leaves"))
    groups = tiers(leaves, "key", "claimed")
    subroots = stored(groups[-1].select("tree", F.element_at("log", -1).alias("subroot")), "subroots")
    n = subroots.count()
    top = tiers(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(n).cast("long").alias("total"), F.col("subroot").alias("hash")))
    root = top[-1].select(F.element_at("log", -1).alias("root")).first()

    above = None
    for blocks in reversed(top):
        above = steps_above(blocks, above).withColumnRenamed("at", "block")
    above = above.select(F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "above")
    for blocks in reversed(groups[1:]):
        above = steps_above(blocks, above).withColumnRenamed("at", "block")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, r in enumerate(batch.drop_columns(["keys"]).to_pylist()):
                paths = list(proofs(r["log"], len(r["hashes"]), r["total"], r["above"]))
                ends = [folded(c, p) for c, p in zip(r["claims"], paths, strict=True)]
                columns = {"key": batch["keys"][i].values, "leaf": pa.array(r["hashes"]), "subroot": pa.array([r["subroot"]] * len(paths))}
                yield pa.record_batch(columns | {"proof": pa.array(paths, pa.list_(STEP)), "folded_root": pa.array(ends)})

    parts = {"keys": "leaves.key", "hashes": "leaves.hash", "claims": "leaves.claimed"}
    lowest = groups[0].join(above, ["tree", "block"]).join(subroots, "tree")
    kind = df.schema[key].dataType.simpleString()
    proven = lowest.select("total", "log", "above", "subroot", *(F.col(c).alias(name) for name, c in parts.items()))
    proven = proven.mapInArrow(prove, f"key {kind}, leaf string, subroot string, proof {PROOF}, folded_root string")
    return proven.select(F.col("key").alias(key), "leaf", "subroot", F.lit(root and root.root).cast("string").alias("root"), "proof", "folded_root")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, held against copies of which a third have their text in lower case.

    doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.
    """
    docs = documents(spark, data_dir)
    names = ["doc_id", "source", "lang", "n_chars"]
    leaf = leaf_digest(*map(F.col, names), F.col("text"))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    claimed = F.when(altered, leaf_digest(*map(F.col, names), F.translate("text", UPPER, LOWER))).otherwise(leaf)
    proven = manifest(docs, "doc_id", "lang", leaf, claimed)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
