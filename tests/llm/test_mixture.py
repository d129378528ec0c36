import random
from collections import defaultdict

import pytest

from panelspark.llm import mixture

SCHEMA = "doc_id long, text string, lang string, source string, tokens string, domain string"
WEIGHTS = {"domain": {"web": 3.0, "books": 1.0}, "lang": {"en": 2.0}}


def divide(budget, family):
    """Shares of (weight, capacity): fill up whoever is below its part, then divide the rest anew."""
    shares, rest = {}, dict(family)
    while rest:
        unit = (budget - sum(shares.values())) / sum(w for w, _ in rest.values())
        full = {k: c for k, (w, c) in rest.items() if c <= w * unit + 1e-9}
        if not full:
            return shares | {k: w * unit for k, (w, _) in rest.items()}
        shares |= full
        rest = {k: v for k, v in rest.items() if k not in full}
    return shares


def expected(leaves, budget, epochs, prefix=()):
    depth = len(prefix)
    if depth == 3:
        return {prefix: budget}
    names = {leaf[depth] for leaf in leaves if leaf[:depth] == prefix}
    weights = WEIGHTS.get(mixture.LEVELS[depth], {})
    family = {n: (weights.get(n, 1.0), epochs * sum(t for leaf, t in leaves.items() if leaf[: depth + 1] == (*prefix, n))) for n in names}
    return {k: v for n, share in divide(budget, family).items() for k, v in expected(leaves, share, epochs, (*prefix, n)).items()}


def corpus():
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(30), rng.choice(["en", "en", "de"]), rng.choice("aaab"), "x", rng.choice(["web", "books", "books", None])) for i in range(2000)]
    return [*rows, rows[0], (None, None, None, None, None, "web"), (5000, "", "en", "z", "x", "web")]


@pytest.mark.parametrize("budget,epochs", [(9000, 1), (20000, 2), (50000, 3), (10**9, 2)])
def test_every_leaf_fills_its_share(spark, budget, epochs):
    rows = corpus()
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixture.with_copies(df, budget_tokens=budget, max_epochs=epochs, weights=WEIGHTS).collect()
    assert len(got) == len(rows)
    leaves, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        leaf = (r["_domain"], r["_lang"], r["_source"])
        assert r["_tokens"] == len((r.text or "").split()) + 1 and 0 <= r["_copies"] <= epochs
        leaves[leaf] += r["_tokens"]
        taken[leaf] += r["_tokens"] * r["_copies"]
        longest[leaf] = max(longest[leaf], r["_tokens"])
    total = sum(leaves.values()) * epochs
    for leaf, share in expected(leaves, min(budget, total), epochs).items():
        assert share - longest[leaf] - 1e-6 <= taken[leaf] <= share + 1e-6


def test_mixture_keeps_columns_and_seed(spark):
    df = spark.createDataFrame(corpus(), SCHEMA)
    one, two = (mixture.mixed(df, weights=WEIGHTS, seed=s) for s in (1, 2))
    assert one.columns == df.columns
    ids = [sorted(str(r.doc_id) for r in m.collect()) for m in (one, mixture.mixed(df.repartition(7), weights=WEIGHTS, seed=1), two)]
    assert ids[0] == ids[1] != ids[2]
    assert mixture.mixed(spark.createDataFrame([], SCHEMA)).count() == 0
