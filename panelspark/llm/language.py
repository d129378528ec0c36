"""Language identification by compression.

For each language a bounded sample of labelled texts becomes a raw-content
zstandard dictionary.  A text is compressed with every dictionary, and the
language whose dictionary leaves the fewest bytes wins: shared words and
endings turn into short references.  The margin between the best and the
second-best language tells how sure the choice is; texts with a narrow margin
can be rejected.

Long texts are compressed in pieces, because a long text soon becomes its own
dictionary.  Every piece counts, so the whole text decides.  Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.store import documents
from panelspark.session import ship_package

UNDETERMINED = "und"
# Bounds of the fitting sample, per language.
SAMPLE_TEXTS = 128
SAMPLE_CHARS = 800

PIECE_CHARS = 1024
LEVEL = 6
MIN_MARGIN = 0.01


def fit_dictionaries(
    df: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS
) -> dict[str, bytes]:
    """A dictionary per non-NULL `lang` value, from at most `sample_texts` different texts of `sample_chars` characters.

    The sample holds the texts with the smallest hashes, so it is the same for
    any order or partitioning of the rows, and copies count once.
    """
    labelled = df.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("h"), F.substring(text, 1, sample_chars).alias("text")
    )
    first = Window.partitionBy("lang").orderBy("h")
    chosen = (
        labelled.select("lang", "h").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= sample_texts).drop("n")
    )
    rows = labelled.join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"]).orderBy("lang", "h").collect()
    joined: dict[str, list[str]] = {}
    for r in rows:
        joined.setdefault(r.lang, []).append(r.text)
    return {k: "\n".join(v).lower().encode() for k, v in joined.items()}


def classify(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """(language, margin): the margin is the share of bytes saved against the second-best language."""
    if not text or not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    text = text.lower()
    pieces = [text[i : i + PIECE_CHARS].encode() for i in range(0, len(text), PIECE_CHARS)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors.items())
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def predicted_language(spark: SparkSession, text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct (lang, margin) for a text column.

    `und` with margin 0 for a NULL text, a text without letters, or when no
    dictionary was fitted.  Equal sizes go to the alphabetically first language.
    """
    ship_package(spark)

    @F.pandas_udf("lang string, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {}
        for lang, content in dictionaries.items():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(dict_data=shared, write_content_size=False)
        for texts in batches:
            yield pd.DataFrame([classify(t, compressors) for t in texts], columns=["lang", "margin"])

    return predict(text)


def held_out(key: Column) -> Column:
    """True for the fifth of the rows that fitting leaves out: crc32 of the key as text, divided by 5, has no remainder."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def identify(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", min_margin: float = MIN_MARGIN) -> DataFrame:
    """Language of each row's text, learned from the labelled rows that are not held out.

    Columns: `key`, held_out, lang_pred, score (the margin, 0 to 1), accepted
    (the text has letters and its margin reaches `min_margin`).  Repeated rows
    give repeated results.
    """
    dictionaries = fit_dictionaries(df.where(~held_out(F.col(key))), text, lang)
    found = predicted_language(df.sparkSession, F.col(text), dictionaries)
    return df.select(F.col(key), held_out(F.col(key)).alias("held_out"), found.alias("found")).select(
        key,
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.margin").alias("score"),
        ((F.col("found.lang") != UNDETERMINED) & (F.col("found.margin") >= min_margin)).alias("accepted"),
    )


def with_clear_language(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows whose language is clear, all columns unchanged."""
    dictionaries = fit_dictionaries(df.where(~held_out(F.col(key))), text, lang)
    found = predicted_language(df.sparkSession, F.col(text), dictionaries)
    return df.where((found["lang"] != UNDETERMINED) & (found["margin"] >= min_margin))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, accepted."""
    return identify(documents(spark, data_dir))
