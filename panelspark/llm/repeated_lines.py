"""Near-duplicate lines: exact set-similarity join with prefix, length and position filters.

A line is the set of its words.  Words are ordered by rarity, the rarest first.
Two sets of Jaccard similarity t or more must then share one of the first
(1 - t) * size + 1 words of either, so only lines with a common word in these
prefixes are compared.  Their sizes and the word's positions in both must leave
room for enough common words, and a parity sketch, which never overstates the
difference of two sets, drops most chance matches.  The survivors' words are
compared exactly.  A line goes when it matches an earlier one.

Equal sets are one entry, named by their first line.  A line needs only one
earlier match, so every entry is first held against the earliest one that
shares one of its rarest words.  The full join then looks for matches of the
rest alone, and a sentence with thousands of variants is not paired with
itself thousands of times over.

Rarity is counted for `RARITY_CELLS` hash cells, a table of fixed size.  Any
order gives exact results; a good one only makes prefixes selective.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.store import documents, stored
from panelspark.operators.joins import bounded_broadcast

PERCENT = 80
RARITY_CELLS = 1 << 18
FIRST_WORDS = 3
# Longer lines need twice the bits in their sketch.
WIDE_FROM = 64


def words_of(line: str) -> Column:
    """64-bit hashes of the line's words, in lower case."""
    return F.expr(f"transform(array_remove(split(lower({line}), '\\\\s+'), ''), w -> xxhash64(w))")


def rarity(df: DataFrame, text: str) -> DataFrame:
    """One row with the array `levels`: for each hash cell, the logarithm of its number of words, 0 to 63."""
    counts = df.select(F.explode(words_of(f"`{text}`")).alias("h")).groupBy(F.pmod("h", F.lit(RARITY_CELLS)).alias("cell")).count()
    level = F.least(F.floor(2 * F.log2(F.coalesce("count", F.lit(0)) + 1)), F.lit(63)).cast("tinyint")
    cells = df.sparkSession.range(RARITY_CELLS).withColumnRenamed("id", "cell").join(counts, "cell", "left")
    return cells.agg(F.transform(F.sort_array(F.collect_list(F.struct("cell", level.alias("level")))), lambda c: c["level"]).alias("levels"))


def coded(lines: DataFrame, levels: DataFrame) -> DataFrame:
    """`lines` with `words`: the distinct words as numbers whose order is rarity, then hash; lines without words are left out."""
    code = lambda h: F.shiftleft(F.get("levels", F.pmod(h, F.lit(RARITY_CELLS)).cast("int")).cast("long"), 57).bitwiseOR(F.shiftrightunsigned(h, 7))
    words = F.sort_array(F.array_distinct(F.transform(words_of("line"), code)))
    # A condition on the words themselves would work them out twice.
    filled = lines.where(F.col("line").rlike(r"\S"))
    return filled.withColumn("levels", levels.scalar()).withColumn("words", words).drop("line", "levels")


def sketched(lines: DataFrame, percent: int) -> DataFrame:
    """`lines` with size, prefix (32-bit word hashes), parity sketches of all and of half the words, and a 128-bit name of the set."""
    size = F.size("words")
    prefix = size - F.ceil(size * percent / 100).cast("int") + 1
    parity = "aggregate({words}, 0L, (s, w) -> s ^ shiftleft(1L, int(w & 63)))"
    return lines.select(
        "key",
        "pos",
        F.xxhash64("words").alias("a"),
        F.xxhash64(F.lit(1), "words").alias("b"),
        size.alias("size"),
        F.transform(F.slice("words", 1, prefix), lambda w: F.shiftright(F.shiftleft(w, 32), 32).cast("int")).alias("prefix"),
        F.expr(parity.format(words="words")).alias("all_odd"),
        F.when(size > WIDE_FROM, F.expr(parity.format(words="filter(words, w -> (w & 64) = 64)"))).otherwise(F.lit(0)).alias("half_odd"),
    )


def may_match(x: str, y: str, percent: int) -> Column:
    """False only if sizes or sketches prove that two entries stay below the threshold."""
    of = lambda side, name: F.col(f"{side}.{name}" if side else name)
    n, m = of(x, "size"), of(y, "size")
    total = of(x, "all_odd").bitwiseXOR(of(y, "all_odd"))
    half = F.when((n > WIDE_FROM) & (m > WIDE_FROM), of(x, "half_odd").bitwiseXOR(of(y, "half_odd"))).otherwise(0)
    differing = F.bit_count(half) + F.bit_count(total.bitwiseXOR(half))
    # Most pairs fail on their sizes, the cheapest test.
    return (100 * m >= percent * n) & (100 * n >= percent * m) & (differing * (100 + percent) <= (n + m) * (100 - percent))


def sharing_a_word(later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of entries with a common prefix word, y before x, that sizes, places and sketches allow to match."""
    x, y = later.alias("x"), earlier.alias("y")
    n, m = F.col("x.size"), F.col("y.size")
    room = F.least(n - F.col("x.place"), m - F.col("y.place")) * (100 + percent) >= percent * (n + m)
    first, second = F.struct("y.key", "y.pos"), F.struct("x.key", "x.pos")
    pairs = x.join(y, (F.col("x.word") == F.col("y.word")) & may_match("x", "y", percent) & room & (first < second))
    return pairs.select(second.alias("x"), first.alias("y"))


def matching(pairs: DataFrame, df: DataFrame, levels: DataFrame, percent: int) -> DataFrame:
    """Entries x (key, pos) of the pairs (x, y) whose words reach the threshold."""
    pairs = stored(pairs, "line-pairs")
    needed = stored(pairs.select("x.*").union(pairs.select("y.*")).distinct().groupBy("key").agg(F.collect_list("pos").alias("places")), "compared-lines")
    texts = df.join(bounded_broadcast(needed.withColumnRenamed("key", "_key")), F.col("key").eqNullSafe(F.col("_key")))
    lines = texts.select("key", F.split("text", "\n").alias("lines"), F.explode("places").alias("pos")).select("key", "pos", F.get("lines", F.col("pos")).alias("line"))
    words = stored(coded(lines.distinct(), levels).select(F.struct("key", "pos").alias("at"), "words"), "line-words")
    both = pairs.join(words.select(F.col("at").alias("x"), F.col("words").alias("x_words")), "x").join(
        words.select(F.col("at").alias("y"), F.col("words").alias("y_words")), "y"
    )
    common = F.size(F.array_intersect("x_words", "y_words"))
    reached = 100 * common >= percent * (F.size("x_words") + F.size("y_words") - common)
    return stored(both.where(reached).select("x.key", "x.pos").distinct(), "matched-lines")


def repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(`key`, n_lines, n_removed, removed): numbers (from 0) of the lines that match an earlier one, for every row.

    Lines end at line feeds.  Two lines match when the Jaccard similarity of
    their sets of lower-case words is at least `percent` / 100.  Earlier means
    in a row with a smaller key, or before in the same text; a NULL key comes
    first.  Lines without words never match.  A NULL text is one empty line.  A
    key names one text: rows that repeat both come out alike.
    """
    df = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    levels = stored(rarity(df, "text"), "rarity")
    lines = stored(sketched(coded(df.select("key", F.posexplode(F.split("text", "\n")).alias("pos", "line")), levels), percent), "lines")
    traits = ["size", "prefix", "all_odd", "half_odd"]
    entries = stored(lines.groupBy("a", "b").agg(F.min(F.struct("key", "pos")).alias("at"), *(F.first(c).alias(c) for c in traits)), "entries")
    at = F.struct("key", "pos")

    # The earliest entry with one of the same rarest words.
    few = entries.select("at.*", F.explode(F.slice("prefix", 1, FIRST_WORDS)).alias("word"), "size", "all_odd", "half_odd")
    earliest = F.min(F.struct("key", "pos", "size", "all_odd", "half_odd")).over(Window.partitionBy("word"))
    led = few.withColumn("lead", earliest).where((at != F.struct("lead.key", "lead.pos")) & may_match("", "lead", percent))
    found = matching(led.select(at.alias("x"), F.struct("lead.key", "lead.pos").alias("y")).distinct(), df, levels, percent)

    # All earlier entries, for those still without a match.
    matched = bounded_broadcast(found.select(F.struct("key", "pos").alias("at")), rows=found.count())
    postings = lambda some: some.select("at.*", F.posexplode("prefix").alias("place", "word"), "size", "all_odd", "half_odd")
    # Both sides of the first join are the same rows, so Spark shuffles them once.
    rest = postings(entries.join(matched, "at", "left_anti"))
    pairs = sharing_a_word(rest, rest, percent).union(sharing_a_word(rest, postings(entries.join(matched, "at", "left_semi")), percent)).distinct()
    found = found.union(matching(pairs, df, levels, percent))

    matched = entries.select("a", "b", "at").join(found.select(F.struct("key", "pos").alias("at"), F.lit(True).alias("matched")), "at", "left")
    marked = lines.select("a", "b", "key", "pos").join(stored(matched, "marked"), ["a", "b"]).where((at != F.col("at")) | F.col("matched"))
    removed = marked.groupBy("key").agg(F.sort_array(F.collect_set("pos")).alias("removed")).withColumnRenamed("key", "_key")
    counted = df.select("key", F.size(F.split("text", "\n")).alias("n_lines")).join(removed, F.col("key").eqNullSafe(F.col("_key")), "left")
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    return counted.select(F.col("key").alias(key), "n_lines", F.size(gone).alias("n_removed"), gone.alias("removed"))


def without_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """`df` with `text` freed of lines that match an earlier one; other columns unchanged."""
    found = repeated_lines(df, key, text, percent).where("n_removed > 0").select(F.col(key).alias("_key"), F.col("removed").alias("_removed")).distinct()
    joined = df.join(found, F.col(key).eqNullSafe(F.col("_key")), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_removed", i)), "\n")
    return joined.withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(kept)).select(*df.columns)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate lines of all documents: doc_id, n_lines, n_removed, removed."""
    return repeated_lines(documents(spark, data_dir))
