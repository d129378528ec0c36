import random
import re

import numpy as np
import pytest

from panelspark.llm import hashing
from panelspark.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, start string"


def brute(rows, size):
    """Kept words per (doc_id, text), by comparing every window with all earlier ones."""
    seen, out = set(), {}
    for doc, text in sorted({(d, t or "") for d, t, _ in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc, text] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def made_up(seed, n, vocabulary=50):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def corpus():
    shared = made_up(0, 30)
    rows = [(i, f"{made_up(i, 20)} {shared if i % 2 else ''}\n{made_up(i + 500, i)}", "x") for i in range(1, 60)]
    rows += [(200, rows[3][1], "x"), (None, shared, None), (201, None, "x"), (202, "", "x"), (203, "a " * 60, "x"), (204, "é\xa0b \x0b c\x1cd " * 5, "x")]
    return [*rows, rows[5], (205, " ".join([shared] * 3), "x")]


@pytest.mark.parametrize("parts,at_once", [(1, 1000000), (7, 100)])
def test_equals_brute_force(spark, monkeypatch, parts, at_once):
    monkeypatch.setattr(rp, "WINDOWS_AT_ONCE", at_once)
    rows = corpus()
    got = rp.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(parts), size=6).collect()
    want = brute(rows, 6)
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.text) for r in got], key=str) == sorted([(d, *want[d, t or ""]) for d, t, _ in rows], key=str)


def test_empty_table(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sorted_integers_round_trip():
    values = np.array([0, 0, 5, 65534, 65535, 131070, 131070, 10**7, 2**26 - 1])
    assert rp.unpack_sorted(rp.pack_sorted(values)).tolist() == values.tolist()


def test_word_hashes_do_not_depend_on_neighbours():
    texts = [b"a bb  ccc", b"", b"\t", b"ccc bb a " + b"x" * 3_000_000, b"a"]
    hashes, counts = hashing.word_hashes(texts)
    assert counts.tolist() == [3, 0, 0, 4, 1]
    assert hashes[0] == hashes[5] == hashes[7] and hashes[1] == hashes[4] and hashes[2] == hashes[3]
    assert len(set(hashes.tolist())) == 4
