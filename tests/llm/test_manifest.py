from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from panelspark.llm import manifest

SCHEMA = "doc_id long, text string, lang string, key string, leaf string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root and, for each leaf, its siblings from the bottom up, by plain repeated grouping."""
    paths, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [(leaves[i : i + 8], under[i : i + 8]) for i in range(0, len(leaves), 8)]
        for run, members in runs:
            for place, below in enumerate(members):
                for leaf in below:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1 :])))
        leaves, under = [digest("".join(run)) for run, _ in runs], [sum(members, []) for _, members in runs]
    return leaves[0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 64, 65, 100, 511, 512])
def test_positions_follow_from_subtree_sizes(n):
    leaves = [digest(str(i)) for i in range(n)]
    log, (root, paths) = manifest.append_log(leaves, n), tree(leaves)
    assert log[-1] == root and len(log) == len(set(log))
    assert [log[manifest.position(0, i, n)] for i in range(n)] == leaves
    found = [[(s["before"], s["after"]) for s in p] for p in manifest.proofs(log, n, n, [])]
    assert found == paths


@pytest.mark.parametrize("parts", [1, 7])
def test_manifest_equals_plain_tree(spark, parts):
    rows = [(i, f"Text {i} é", "en" if i % 50 else "de", "x", None) for i in range(1300)]
    rows += [(None, None, None, None, None), (5000, "", None, "", ""), (5001, "same", "", "x", "x"), (5001, "same", "", "x", "x"), (5002, "long " * 20000, "fr", "x", "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    changed = F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    got = manifest.manifest(df, "doc_id", "lang", manifest.leaf_digest(F.col("doc_id"), F.col("text")), manifest.leaf_digest(F.col("doc_id"), changed)).collect()

    names = [None, "", "de", "en", "fr"]
    ordered = [sorted((r[0] if r[0] is not None else -1, digest(field(r[0]) + field(r[1]))) for r in rows if r[2] == name) for name in names]
    built = [tree([leaf for _, leaf in leaves]) for leaves in ordered]
    root, top = tree([b[0] for b in built])
    want = [(key, leaf, b[0], root, tuple(path + above)) for leaves, b, above in zip(ordered, built, top) for (key, leaf), path in zip(leaves, b[1])]
    found = [(r.doc_id if r.doc_id is not None else -1, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in got]
    assert sorted(found) == sorted(want)
    text = {r[0]: r[1] for r in rows}
    for r in got:
        changed = r.doc_id is not None and r.doc_id % 2 == 0 and text[r.doc_id].upper() != text[r.doc_id]
        assert (r.folded_root != r.root) == changed


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert manifest.manifest(df, "doc_id", "lang", manifest.leaf_digest(F.col("text"))).collect() == []
