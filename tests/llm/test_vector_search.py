import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, rank string, score string"


def table(spark, vectors, parts=3):
    return spark.createDataFrame([(k, v, "x", None) for k, v in vectors], SCHEMA).repartition(parts)


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return found


def nearest(vectors, query, k):
    score = lambda v: sum(a * b for a, b in zip(v, dict(vectors)[query]))
    best = sorted((-score(v), key) for key, v in vectors if key != query)[:k]
    return [(i + 1, key, -s) for i, (s, key) in enumerate(best)]


def test_few_vectors_and_odd_ones(spark):
    good = [(i, [float(i % 4), 1.0, -float(i)]) for i in range(9)]
    odd = [(None, [1.0, 2.0, 3.0]), (20, None), (21, []), (22, [0.0, 0.0, 0.0]), (23, [1.0, None, 2.0]), (24, [float("nan"), 1.0, 1.0]), (25, [float("inf"), 1.0, 1.0]), (26, [1.0, 2.0])]
    got = by_query(vector_search.neighbours(table(spark, good + odd + good[:2]), F.col("vec_id") % 2 == 0, k=20).collect())
    assert got == {q: nearest(good, q, 20) for q in (0, 2, 4, 6, 8)}


def test_copies_of_a_third_of_all_vectors(spark):
    random = np.random.default_rng(1)
    vectors = [(i, [3.0, 0.5, 0.25, 1.0] if i % 3 == 0 else random.normal(size=4).tolist()) for i in range(900)]
    got = by_query(vector_search.neighbours(table(spark, vectors), F.col("vec_id") % 90 == 0, k=5).collect())
    assert sorted(got) == list(range(0, 900, 90))
    for query, found in got.items():
        assert found == nearest(vectors, query, 5)


@pytest.mark.parametrize("lengths", [False, True])
def test_recall_against_brute_force(spark, lengths, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    random = np.random.default_rng(2)
    centres = random.normal(size=(20, 16))
    points = centres[random.integers(0, 20, 3000)] + random.normal(size=(3000, 16)) * 0.4
    points *= random.uniform(0.5, 2, size=(3000, 1)) if lengths else 1
    got = by_query(vector_search.neighbours(table(spark, list(enumerate(points.tolist()))), F.col("vec_id") % 20 == 0, k=10).collect())
    scores = points[::20] @ points.T
    hits = 0
    for i, query in enumerate(range(0, 3000, 20)):
        scores[i, query] = -np.inf
        assert [r[0] for r in got[query]] == list(range(1, 11))
        hits += len({r[1] for r in got[query]} & set(np.argsort(-scores[i])[:10].tolist()))
    assert hits >= 0.9 * 150 * 10


def test_no_vectors(spark):
    assert vector_search.neighbours(table(spark, []), F.lit(True)).count() == 0
    assert vector_search.neighbours(table(spark, [(1, None)]), F.lit(True)).count() == 0
