import hashlib

from pyspark.sql import functions as F

from panelspark.llm import exact_copies as ec

SCHEMA = "doc_id long, text string, row string"


def brute(rows):
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault(text or "", []).append(doc)
    low = lambda d: -1 if d is None else d
    out = []
    for text, docs in groups.items():
        keep = max(docs, key=low)
        for d in docs:
            out.append((d, keep, len(docs), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


ROWS = [
    (1, "a", "x"), (2, "a", "x"), (3, "a ", "x"), (4, None, None), (5, "", "x"), (6, "abcdefgh" * 9, "x"), (7, "abcdefgh" * 9, "x"),
    (8, "abcdefgh" * 8 + "abcdefgi", "x"), (9, "héé\n\r 😀" * 7, "x"), (10, "héé\n\r 😀" * 7, "x"), (None, "a", "x"), (2, "a", "x"),
    (11, "abcdefgh" * 18, "x"),
]


def check(spark, rows):
    got = ec.exact_copies(spark.createDataFrame(rows, SCHEMA), block_chars=4).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=str) == brute(rows)
    assert sum(r.kept for r in got) == len({t or "" for _, t, _ in rows})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_groups_equal_brute_force(spark):
    check(spark, ROWS)


def test_shared_block_keys_are_noticed(spark, monkeypatch):
    key = ec.block_key
    monkeypatch.setattr(ec, "block_key", lambda b, seed: key(F.lit("one") if seed == 0 else b, seed))
    check(spark, ROWS)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert ec.exact_copies(df).count() == 0
    assert ec.without_copies(df).count() == 0


def test_without_copies_keeps_one_row_of_each_text(spark):
    got = ec.without_copies(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted((r.text or "") for r in got) == sorted({t or "" for _, t, _ in ROWS})
    assert {r.doc_id for r in got} == {2, 3, 5, 7, 8, 10, 11}
