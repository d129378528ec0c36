"""Secrets in text: known patterns, and strings that pass as random.

Three patterns find the usual forms: assignments to words such as `password`,
access key ids, and long hexadecimal strings.  Keys of unknown form show by
their randomness.  Every other long run of key characters gets its likely
encoding (hexadecimal or base 64) and three tests against uniformly random
characters: chi-squared on the use of the alphabet, the number of runs above
and below its middle, and the correlation of neighbours.

Short strings often pass by chance.  Therefore p-values are counted over the
whole table by encoding and length, each different string once.  True keys
spread evenly over all p-values and words crowd near zero, which tells how many
of the strings above a p-value are no keys.  For each length the cut is the
lowest p-value that keeps this share below `max_false`.  Where too few strings
are found to tell, all but the least random ones count as keys.

Everything runs in Spark expressions within the scan of the table; only the
cuts, a few dozen numbers, come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.store import documents

# Kind, pattern, least length of the pattern's group (0: the pattern says it).
BASE = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 0),
    ("hex", r"([0-9a-f]{24,})", 0),
]
KEY_LIKE = r"([A-Za-z0-9+/_-]{20,})"
RANDOM = "random"

ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
LENGTH_BANDS = 12
P_BINS = 20
MAX_FALSE = 0.05
# Fewer different strings than this do not show how p-values spread; then this p-value is the cut.
FEW, FEW_CUT = 2 * P_BINS, 0.05

SPANS = "array<struct<start:int,end:int,order:int,kind:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches without overlap: start, end (in code points) and the pattern's group.

    The text between two matches gives their distance, so places add up from the left.
    """
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda m, g: F.struct(m.alias("m"), g.alias("g"))),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["m"]).alias("n"), m["g"].alias("g")),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,g:string>>").alias("found"))
    placed = F.aggregate(
        F.filter(parts, lambda p: p["n"].isNotNull()),
        empty,
        lambda done, p: F.struct(
            (done["at"] + p["gap"] + p["n"]).alias("at"),
            F.array_append(done["found"], F.struct((done["at"] + p["gap"]).alias("start"), (done["at"] + p["gap"] + p["n"]).alias("end"), p["g"].alias("g"))).alias("found"),
        ),
        lambda done: done["found"],
    )
    return F.when(text.rlike(pattern), placed).otherwise(empty["found"])


def base_spans(text: Column) -> Column:
    """Spans of the known patterns by start, then in the order of `BASE`."""

    def spans(order: int, kind: str, pattern: str, least: int) -> Column:
        long_enough = F.filter(matches(text, pattern), lambda m: F.length(m["g"]) >= least)
        return F.transform(long_enough, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(order).alias("order"), F.lit(kind).alias("kind")))

    found = [spans(order, *form) for order, form in enumerate(BASE)]
    return F.array_sort(F.concat(*found)).cast(SPANS)


def two_sided(z: Column) -> Column:
    """Chance of a standard normal value further from zero than `z`, within 0.003."""
    return F.exp(-0.717 * F.abs(z) - 0.416 * z * z)


def tested(candidates: Column) -> Column:
    """Start, end, hash, group (encoding and length) and p-value of each key-like string."""
    size = lambda c: F.when(c["hex"], 16).otherwise(64)
    valued = F.transform(
        F.transform(candidates, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["g"].alias("g"), m["g"].rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").alias("hex"))),
        lambda c: F.struct(
            c["start"],
            c["end"],
            c["hex"],
            F.xxhash64(c["g"]).alias("id"),
            F.transform(
                F.regexp_extract_all(F.when(c["hex"], F.lower(c["g"])).otherwise(F.translate(c["g"], "-_", "+/")), F.lit("(.)"), F.lit(1)),
                lambda x: F.position(x, F.when(c["hex"], F.lit(ALPHABETS[0])).otherwise(F.lit(ALPHABETS[1]))) - 1.0,
            ).alias("v"),
        ),
    )
    zero = F.struct(*(F.lit(0.0).alias(n) for n in ("last", "sum", "squares", "products", "runs", "high")))
    summed = F.transform(
        valued,
        lambda c: F.struct(
            c["start"],
            c["end"],
            c["hex"],
            c["id"],
            F.size(c["v"]).cast("double").alias("n"),
            size(c).cast("double").alias("k"),
            F.aggregate(F.array_distinct(c["v"]), F.lit(0.0), lambda s, x: s + F.pow(F.size(F.filter(c["v"], lambda y: y == x)), F.lit(2.0))).alias("counts2"),
            F.aggregate(
                c["v"],
                zero,
                lambda s, x: F.struct(
                    x.alias("last"),
                    (s["sum"] + x).alias("sum"),
                    (s["squares"] + x * x).alias("squares"),
                    (s["products"] + s["last"] * x).alias("products"),
                    (s["runs"] + ((s["last"] >= size(c) / 2) != (x >= size(c) / 2)).cast("double")).alias("runs"),
                    (s["high"] + (x >= size(c) / 2).cast("double")).alias("high"),
                ),
            ).alias("s"),
            c["v"][0].alias("first"),
        ),
    )

    def scores(c: Column) -> Column:
        n, k, s = c["n"], c["k"], c["s"]
        chi = (k / n * c["counts2"] - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        # The first character was compared with 0, which lies below the middle.
        changes = s["runs"] - (c["first"] >= k / 2).cast("double")
        mixed = 2 * s["high"] * (n - s["high"])
        runs = F.when(mixed > n, (changes - mixed / n) / F.sqrt(mixed * (mixed - n) / (n * n * (n - 1)))).otherwise(F.lit(9.0))
        spread = s["squares"] - s["sum"] * s["sum"] / n
        # Neighbours in a ring: the last character is followed by the first.
        serial = F.when(spread > 0, (s["products"] + s["last"] * c["first"] - s["sum"] * s["sum"] / n) / spread * F.sqrt(n)).otherwise(F.lit(9.0))
        least = F.least(two_sided(chi), two_sided(runs), two_sided(serial))
        band = F.least(F.floor(2 * F.log2(n / 20)).cast("int"), F.lit(LENGTH_BANDS - 1))
        return F.struct(
            c["start"].alias("start"),
            c["end"].alias("end"),
            c["id"].alias("id"),
            (band + F.when(c["hex"], 0).otherwise(LENGTH_BANDS)).alias("group"),
            (1 - F.pow(1 - least, F.lit(3.0))).alias("p"),
        )

    return F.transform(summed, scores)


def lowest_accepted(counts: dict[int, list[int]], max_false: float) -> list[float]:
    """For each group the lowest p-value above which at most `max_false` of the strings are no keys; 2 accepts none.

    Keys spread evenly over all p-values, so those above one half tell their number.
    Groups of fewer than `FEW` strings have the cut `FEW_CUT`.
    """
    cuts = []
    for group in range(2 * LENGTH_BANDS):
        bins = counts.get(group, [0] * P_BINS)
        if sum(bins) < FEW:
            cuts.append(FEW_CUT)
            continue
        keys_per_bin = sum(bins[P_BINS // 2 :]) / (P_BINS - P_BINS // 2)
        passing = [b for b in range(P_BINS // 2 + 1) if sum(bins[b:]) and sum(bins[b:]) - keys_per_bin * (P_BINS - b) <= max_false * sum(bins[b:])]
        cuts.append(passing[0] / P_BINS if passing else 2.0)
    return cuts


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", max_false: float = MAX_FALSE) -> DataFrame:
    """(`key`, base, random): the spans of secrets in each text, as arrays of (start, end, order, kind).

    Places count code points, the end is exclusive.  Random strings that touch
    a base span are left out.  A NULL or empty text has no spans; repeated rows
    give repeated results; other columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = df.select(F.col(key), base_spans(whole).alias("base"), matches(whole, KEY_LIKE).alias("runs"))
    free = F.filter("runs", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    found = found.select(key, "base", tested(free).alias("tested"))
    histogram = (
        found.select(F.explode("tested").alias("t"))
        .select("t.group", F.least(F.floor(F.col("t.p") * P_BINS), F.lit(P_BINS - 1)).cast("int").alias("bin"), "t.id")
        .distinct()
        .groupBy("group", "bin")
        .count()
        .collect()
    )
    counts: dict[int, list[int]] = {}
    for r in histogram:
        counts.setdefault(r["group"], [0] * P_BINS)[r["bin"]] = r["count"]
    cuts = F.array(*map(F.lit, lowest_accepted(counts, max_false)))
    random = F.transform(
        F.filter("tested", lambda t: t["p"] >= F.get(cuts, t["group"])),
        lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit(len(BASE)).alias("order"), F.lit(RANDOM).alias("kind")),
    )
    return found.select(key, "base", random.cast(SPANS).alias("random"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans."""
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *(number(kind) for kind, _, _ in BASE),
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "random"))).alias("spans"),
    )
