import random

from panelspark.llm import repeated_lines as rl

SCHEMA = "doc_id long, text string, key string, pos string"


def brute(rows):
    """Removed lines per key, by comparing each line with all earlier ones."""
    seen, out = [], {}
    for doc, text in sorted({(d, t or "") for d, t, _, _ in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        removed = []
        for i, line in enumerate(text.split("\n")):
            words = set(line.lower().split())
            if words and any(100 * len(words & s) >= 80 * len(words | s) for s in seen):
                removed.append(i)
            seen.append(words)
        out[doc] = (len(text.split("\n")), len(removed), removed)
    return out


def corpus(seed):
    """Made-up lines: some used again, some with one or more words changed."""
    rng = random.Random(seed)
    pool = [[f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(rng.choice([1, 3, 9, 20, 70, 130]))] for _ in range(60)]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 1, 1, 4, 9])):
                line[rng.randrange(len(line))] = rng.choice(["New", f"w{rng.randrange(5000)}"])
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines), "x", None))
    return [*rows, (500, None, "x", "x"), (501, "", None, None), (502, "\n \n\t\n", "x", "x"), (None, rows[7][1], "x", "x"), rows[9], (503, "a\na\nA a", "x", "x")]


def test_equals_comparison_of_all_lines(spark):
    rows = corpus(1)
    got = rl.repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    want = brute(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_lines, r.n_removed, r.removed) for r in got} == want


def test_text_without_repeated_lines(spark):
    rows = [(1, "one two three\nfour", "x", None), (2, "Four\nnew line here\none two three", "y", None), (3, None, "z", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = rl.without_repeated_lines(df)
    assert got.columns == df.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: rows[0][1], 2: "new line here", 3: None}
    assert rl.repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
