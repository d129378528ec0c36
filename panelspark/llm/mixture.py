"""Mixing sources to target weights by hierarchical budgeting.

Documents form a tree of domains, languages and sources.  A token budget runs
down the tree: every node divides its share among its children by weight.  A
child cannot take more than its documents hold, repeated `max_epochs` times;
what it leaves goes to its siblings in proportion to their weights, and only
what all of them together cannot take goes to the parent's siblings.

Each source then fills its share from seeded epochs.  An epoch is one random
order of the source's documents; whole epochs are taken first, and of the last
one the longest prefix that fits.

No source is ordered in one task.  Token counts are summed by slices of the
random order, which tells the slice where the prefix ends, and only that slice
is looked at document by document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.store import documents, stored
from panelspark.operators.joins import bounded_broadcast

LEVELS = ("domain", "lang", "source")
# Relative to siblings; values that are not listed weigh 1.
WEIGHTS = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
DOMAINS = 4
MAX_EPOCHS = 2
SEED = 17
SLICES = 4096


def leaf_columns(df: DataFrame) -> dict[str, Column]:
    """Domain, language and source; a NULL counts as an empty name.

    Sources are dealt into `DOMAINS` domains by their name when the table has no domain column.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    domain = text("domain") if "domain" in df.columns else F.concat(F.lit("d"), F.crc32(text("source").cast("binary")) % DOMAINS)
    return {"domain": domain, "lang": text("lang"), "source": text("source")}


def weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    cases = weights.get(level, {}).items()
    return reduce(lambda other, case: F.when(F.col(level) == case[0], float(case[1])).otherwise(other), cases, F.lit(1.0))


def budgets(leaves: DataFrame, levels: tuple[str, ...], budget: Column, max_epochs: int, weights: dict[str, dict[str, float]]) -> DataFrame:
    """`leaves` (levels, tokens) with each leaf's share of `budget`, an aggregate over `leaves`.

    Within a family, children are met in the order of capacity by weight.  A
    child is filled up if it holds no more than its part of what is then left.
    """
    parents = leaves.agg(budget.cast("double").alias("budget")).withColumn("root", F.lit(0))
    leaves = leaves.withColumn("root", F.lit(0))
    for depth, level in enumerate(levels):
        family = ["root", *levels[:depth]]
        children = leaves.groupBy(*family, level).agg((F.sum("tokens") * float(max_epochs)).alias("capacity")).withColumn("weight", weight(level, weights))
        all_of = Window.partitionBy(*family)
        ordered = all_of.orderBy(F.col("capacity") / F.col("weight"), level)
        shares = (
            children.join(parents, family)
            .withColumn("filled", F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("full", F.col("capacity") * F.col("open") <= F.col("weight") * (F.col("budget") - F.col("filled")))
            .withColumn("taken", F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(all_of))
            .withColumn("sharing", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(all_of))
        )
        part = F.col("weight") * (F.col("budget") - F.col("taken")) / F.col("sharing")
        parents = shares.select(*family, level, F.when(F.col("full"), F.col("capacity")).otherwise(part).alias("share")).withColumnRenamed("share", "budget")
    return leaves.join(parents, ["root", *levels]).drop("root")


def with_copies(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    budget_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    weights: dict[str, dict[str, float]] = WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """`df` with `_tokens`, the leaf (`_domain`, `_lang`, `_source`) and `_copies`: how often each row enters the mixture.

    Tokens are words and one end mark for each row, so a NULL or empty text
    has one.  Without `budget_tokens` the mixture is as large as the table.
    Repeated rows are chosen one by one.
    """
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+")).cast("long")
    levels = tuple(f"_{level}" for level in LEVELS)
    place = F.xxhash64(F.lit(seed), F.col(key), F.length(text))
    rows = df.withColumns({f"_{k}": c for k, c in leaf_columns(df).items()} | {"_tokens": words + 1, "_place": place})
    rows = rows.withColumn("_slice", F.pmod("_place", F.lit(SLICES)))
    slices = stored(rows.groupBy(*levels, "_slice").agg(F.sum("_tokens").alias("tokens")), "slices")

    leaves = slices.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = F.sum("tokens") if budget_tokens is None else F.lit(budget_tokens)
    shares = budgets(leaves, levels, total, max_epochs, {f"_{k}": w for k, w in weights.items()})
    # The share may miss a whole number of epochs by a rounding error.
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    shares = shares.select(*levels, epochs.alias("_epochs"), F.greatest(F.col("budget") - epochs * F.col("tokens"), F.lit(0.0)).alias("_rest"))
    run = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("_slice"))
    ends = slices.withColumn("run", run).join(shares, list(levels))
    last = F.min(F.when(F.col("run") > F.col("_rest"), F.struct(F.col("_slice").alias("slice"), (F.col("_rest") - F.col("run") + F.col("tokens")).alias("room"))))
    plan = stored(ends.groupBy(*levels, "_epochs").agg(last.alias("_last")), "plan")

    planned = rows.join(bounded_broadcast(plan), list(levels))
    clear = planned.where("_last is null or _slice <> _last.slice").withColumn("_first", F.coalesce(F.col("_slice") < F.col("_last.slice"), F.lit(True)))
    order = Window.partitionBy(*levels).orderBy("_place", F.xxhash64(text)).rowsBetween(Window.unboundedPreceding, 0)
    at_end = planned.where("_slice = _last.slice").withColumn("_first", F.sum("_tokens").over(order) <= F.col("_last.room"))
    chosen = clear.unionByName(at_end).withColumn("_copies", (F.col("_epochs") + F.col("_first").cast("int")).cast("int"))
    return chosen.drop("_place", "_slice", "_epochs", "_last", "_first")


def mixed(df: DataFrame, **options) -> DataFrame:
    """The mixture itself: rows of `df` with its columns unchanged, each as often as it was chosen."""
    chosen = with_copies(df, **options).where("_copies > 0")
    return chosen.withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*df.columns)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mixture of the table's own size: doc_id, domain, lang, source, n_tokens, copies."""
    chosen = with_copies(documents(spark, data_dir))
    return chosen.select("doc_id", *(F.col(f"_{level}").alias(level) for level in LEVELS), F.col("_tokens").alias("n_tokens"), F.col("_copies").alias("copies"))
