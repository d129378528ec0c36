"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed number of characters.  The distinct
blocks are sorted and numbered, so each block has one integer name.  Adjacent
names of a document are then paired, the distinct pairs are sorted and
numbered in turn, and so on until every document has a single name.  Two
documents get the same name exactly when their texts are identical.

Blocks travel under a 128-bit key.  The same aggregation that finds the
distinct keys also compares the blocks below each key (its smallest and its
largest block must be equal), so a key that two blocks share is noticed, and
the naming starts again with other keys.  Names are therefore free of
collisions, not merely unlikely to collide.

All work is DataFrame code.  Copies collapse in partial aggregation before a
shuffle, so a text that fills a third of the table costs no more than another.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.store import documents, stored

BLOCK_CHARS = 4096


def blocks_of(text: Column, block_chars: int) -> Column:
    """The text's blocks in order; an empty text is one empty block."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(pieces)


def block_key(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def numbered(distinct: DataFrame, *keys: str) -> DataFrame:
    """Distinct keys with a positive integer `name` that grows in key order."""
    return stored(distinct.orderBy(*keys).withColumn("name", F.monotonically_increasing_id() + 1), "names")


def document_names(df: DataFrame, key: str, text: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per input row: row, key, sha256 and the identity (level, name) of its text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    for seed in count():
        block = df.select(F.explode(blocks_of(whole, block_chars)).alias("block"))
        checked = stored(
            block.groupBy(block_key(F.col("block"), seed).alias("k"))
            .agg(F.min("block").alias("low"), F.max("block").alias("high"))
            .select("k.a", "k.b", (F.col("low") != F.col("high")).alias("shared")),
            "blocks",
        )
        if checked.where("shared").isEmpty():
            break
    names = numbered(checked.select("a", "b"), "a", "b")
    rows = stored(
        df.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).alias("key"),
            F.sha2(whole.cast("binary"), 256).alias("sha256"),
            F.transform(blocks_of(whole, block_chars), lambda b: block_key(b, seed)).alias("keys"),
        ),
        "rows",
    )
    current = (
        rows.select("row", F.size("keys").alias("n"), F.posexplode("keys").alias("pos", "k"))
        .select("row", "n", "pos", F.col("k.a").alias("a"), F.col("k.b").alias("b"))
        .join(names, ["a", "b"])
        .select("row", "n", "pos", "name")
    )
    done = []
    for level in count():
        current = stored(current, "level")
        done.append(current.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        rest = current.where("n > 1")
        if rest.isEmpty():
            break
        pairs = stored(
            rest.groupBy("row", "n", F.floor(F.col("pos") / 2).cast("int").alias("half")).agg(
                F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("a"),
                F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(0)).alias("b"),
            ),
            "pairs",
        )
        names = numbered(pairs.select("a", "b").distinct(), "a", "b")
        current = pairs.join(names, ["a", "b"]).select("row", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.col("half").alias("pos"), "name")
    return rows.select("row", "key", "sha256").join(reduce(DataFrame.unionAll, done), "row")


def exact_copies(df: DataFrame, key: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Groups of rows with identical text, one result row per input row.

    Columns: `key`, keep_id (key of the row that stays: the largest of the
    group), group_size, kept, text_sha256 (of the UTF-8 text).  A NULL text
    counts as empty.  A NULL key ranks below every other.  If the largest key
    occurs on several rows of a group, one of them is kept.  Other columns of
    `df` are ignored; an empty table gives an empty result.
    """
    named = stored(document_names(df, key, text, block_chars), "named")
    groups = stored(
        named.groupBy("level", "name").agg(F.max(F.struct("key", "row")).alias("keep"), F.count("*").alias("group_size")), "groups"
    )
    return named.join(groups, ["level", "name"]).select(
        F.col("key").alias(key),
        F.col("keep.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def without_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`df` without repeated texts, all columns unchanged; the row with the largest key of each text stays."""
    kept = exact_copies(df, key, text).where("kept").select(F.col(key).alias("_key"), F.col("text_sha256").alias("_sha"))
    sha = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    same = df.groupBy(F.col(key).alias("_key")).count().where("count > 1").select("_key")
    again = stored(same, "repeated-keys")
    staying = df.join(kept, F.col(key).eqNullSafe(F.col("_key")) & (sha == F.col("_sha")), "left_semi")
    if again.isEmpty():
        return staying
    # Rows that repeat both key and text would all pass the semi-join: one of them is taken.
    hit = F.col(key).eqNullSafe(F.col("_key"))
    return staying.join(again, hit, "left_anti").unionByName(
        staying.join(again, hit, "left_semi").withColumn("_sha", sha).dropDuplicates([key, "_sha"]).drop("_sha")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_copies(documents(spark, data_dir))
