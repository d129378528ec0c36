import base64
import hashlib
import random
from collections import Counter

import numpy as np

from panelspark.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, range string"
RANKS = np.arange(fp.ENTROPY_BINS)


def made_up(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(words))


def test_entropy_equals_counting():
    data = np.frombuffer((made_up(1, 60) + "a" * 90 + "é€😀" * 9).encode(), np.uint8)
    want = []
    for i in range(len(data) - fp.WINDOW + 1):
        shares = np.array(list(Counter(data[i : i + fp.WINDOW].tolist()).values())) / fp.WINDOW
        want.append(-(shares * np.log2(shares)).sum() / 6 * (fp.ENTROPY_BINS - 1))
    assert np.abs(fp.entropy_bins(data) - np.array(want)).max() <= 0.51


def test_likeness_falls_with_edits():
    text = made_up(2, 3000)
    own = fp.digest(text.encode(), RANKS)
    near = fp.digest((text[:5000] + " inserted words " + text[5000:]).encode(), RANKS)
    half = fp.digest((text[: len(text) // 2] + made_up(3, 1500)).encode(), RANKS)
    other = fp.digest(made_up(4, 3000).encode(), RANKS)
    assert fp.likeness(own, own) == 1
    assert fp.likeness(own, near) > 0.6 > 0.55 > fp.likeness(own, half) > 0.3 > 0.1 > fp.likeness(own, other)


def test_every_text_has_a_feature():
    for n in range(1, 201):
        a, b = (made_up(seed, 60)[:n].encode() for seed in (5, 6))
        assert len(fp.digest(a, RANKS)) == len(fp.digest(b, RANKS)) == len(fp.digest(b"a" * n, RANKS)) == 1
        assert n < 8 or fp.likeness(fp.digest(a, RANKS), fp.digest(b, RANKS)) < 0.5
    assert fp.likeness(fp.digest(b"a" * 300, RANKS), fp.digest(b"b" * 300, RANKS)) < 0.5
    assert len(fp.digest(b"", RANKS)) == 0


def test_rows_follow_by_descending_key(spark):
    rows = [(i * 3, made_up(i, 5 + i * 7), "x") for i in range(80)] + [(500, None, None), (501, "", "x"), (502, "é😀", "x"), (503, rows_text := made_up(9, 68), "x"), (3 * 9, rows_text, "x")]
    rows = [r for i, r in enumerate(rows) if r[0] != 27 or i > 80] + [(None, "without key", "x")]
    got = {r.doc_id: r for r in fp.fingerprints(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(got) == len(rows)
    for (doc, text, _), (_, following, _) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, following = text or "", following or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (got[doc].n_chars, got[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[doc].near_edited <= 1 and 0 <= got[doc].near_next <= 1
    assert got[503].fingerprint == got[27].fingerprint and len(base64.b64decode(got[27].fingerprint)) % 256 == 0
    assert got[500].fingerprint == got[501].fingerprint == ""


def test_one_row_repeated_rows_and_empty_table(spark):
    assert [(r.near_next, r.n_chars) for r in fp.fingerprints(spark.createDataFrame([(1, "abc", "x")], SCHEMA)).collect()] == [(1.0, 3)]
    assert [r.near_next for r in fp.fingerprints(spark.createDataFrame([(1, "abc", "x")] * 3, SCHEMA)).collect()] == [1.0] * 3
    assert fp.fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
