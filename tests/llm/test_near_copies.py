import random
import re

import numpy as np
import pytest

from panelspark.llm import near_copies as nc
from panelspark.llm.components import components

SCHEMA = "doc_id long, text string, node string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(rows, size, percent):
    """Smallest key reachable by links, comparing all pairs."""
    sets = [shingles(t, size) for _, t, _ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _, _) in enumerate(rows))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(seed):
    """Made-up texts: groups of edited copies, a passage that many share, short texts and odd rows."""
    rng, texts = random.Random(seed), []
    passage = " ".join(f"p{i}" for i in range(30))
    for _ in range(25):
        original = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([5, 9, 30, 80, 300]))]
        texts += [edited(rng, original, rng.randrange(1 + len(original) // 20)) for _ in range(rng.choice([1, 2, 12]))]
    texts += [f"{passage} " + " ".join(f"q{rng.randrange(3000)}" for _ in range(rng.choice([2, 6, 60]))) for _ in range(30)]
    hub = [f"h{i}" for i in range(150)]
    texts += [edited(rng, hub, rng.randrange(12)) for _ in range(60)]
    texts += ["", None, " \t", "one", "ONE", "one two", "one two É", "one two é", texts[0], texts[0]]
    rng.shuffle(texts)
    return [(1000 + i, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_equals_comparison_of_all_pairs(spark, size, percent):
    rows = corpus(size)
    got = nc.near_copies(spark.createDataFrame(rows, SCHEMA), words=size, percent=percent).collect()
    assert sorted(tuple(r) for r in got) == brute(rows, size, percent)


def test_empty_table_and_missing_keys(spark):
    assert nc.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", "x"), (3, "a b c d e f", "x"), (None, None, None), (4, "z", "x"), (4, "z", "x")]
    got = nc.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted([(r.doc_id, r.component_id) for r in got], key=str) == [(3, 3), (4, 4), (4, 4), (None, 3), (None, None)]


def test_sets_within_the_threshold_share_a_segment():
    rng = np.random.default_rng(0)
    for size in (7, 12, 40, 41, 200, 900):
        for n_sets in (2, 10**4, 10**9):
            plan = {b: nc.allocate(b, n_sets, 85) for b in range(40)}
            for _ in range(30):
                a = np.unique(rng.integers(0, 2**64, size, np.uint64))
                differing = nc.max_difference(2 * size, 85)
                lost = rng.integers(0, differing + 1)
                b = np.unique(np.concatenate([a[rng.permutation(size)[lost:]], rng.integers(0, 2**64, rng.integers(0, differing - lost + 1), np.uint64)]))
                common = len(np.intersect1d(a, b))
                if 100 * common >= 85 * (len(a) + len(b) - common):
                    (x, whole_x), (y, whole_y) = nc.index_entries(a, 85, plan), nc.index_entries(b, 85, plan)
                    assert len(np.intersect1d(x[whole_x], y)) or len(np.intersect1d(x, y[whole_y])) or len(np.setxor1d(a, b)) == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in got}
    assert len(got) == 41 + 30 and len(set(roots.values())) == 2 and roots[0] == roots[40] != roots[100] == roots[129]
