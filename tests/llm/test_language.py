import random

from pyspark.sql import functions as F

from panelspark.llm import language
from panelspark.llm.store import documents

SCHEMA = "doc_id long, text string, lang string, score string"

# Made-up texts: short word lists of two languages in random order.
WORDS = {
    "en": "the of and that with from there which would their about under house water".split(),
    "de": "der die und nicht mit von auch über werden zwischen haus wasser größer schon".split(),
}


def made_up(lang, words, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


def test_recognises_held_out_texts_and_odd_rows(spark):
    rows = [(i, made_up(lang, 40, i), lang, "x") for i in range(60) for lang in [("en", "de")[i % 2]]]
    odd = [(100, None, "en", "x"), (101, "", None, "x"), (102, "123 456 --", "de", "x"), (None, made_up("en", 9000, 1), None, None), (0, rows[0][1], "en", "x")]
    got = language.identify(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(got) == len(rows) + len(odd)
    known = {r[0]: r[2] for r in rows}
    for r in got:
        if r.doc_id in known:
            assert r.lang_pred == known[r.doc_id] and r.accepted
        assert 0 <= r.score <= 1
    assert {r.doc_id: (r.lang_pred, r.accepted) for r in got if r.doc_id in (100, 101, 102)} == dict.fromkeys((100, 101, 102), ("und", False))
    assert [r.lang_pred for r in got if r.doc_id is None] == ["en"]


def test_empty_and_unlabelled_tables(spark):
    assert language.identify(spark.createDataFrame([], SCHEMA)).count() == 0
    got = language.identify(spark.createDataFrame([(1, "abc", None, None)], SCHEMA)).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]


def test_held_out_accuracy(spark, sf01):
    df = documents(spark, sf01)
    got = language.identify(df).join(df.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.95


def test_filter_keeps_columns(spark):
    rows = [(i, made_up("en", 30, i) if i % 3 else None, "en", "x") for i in range(30)] + [(99, made_up("de", 30, 1), "de", "y")] * 3
    df = spark.createDataFrame(rows, SCHEMA)
    got = language.with_clear_language(df)
    assert got.columns == df.columns
    assert got.where("text is null").count() == 0 and got.count() >= 20


def test_number_signs_are_no_letters():
    assert language.classify("½ ² 3 ٣", {"de": None}) == ("und", 0.0)
