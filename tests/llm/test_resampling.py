import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from panelspark.llm import resampling

SCHEMA = "doc_id long, text string, weight string, score string"
WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
ROWS = [(i, " ".join(f"w{(i * j) % 37} É{j % 5}" for j in range(i % 60)), None, "x") for i in range(400)]
ROWS += [(None, "no key " * 20, None, None), (1000, None, "x", "x"), (1001, "", "x", "x"), (1002, "!? --", "x", "x"), (1003, "Same text " * 15, "x", "x"), (1003, "Same text " * 15, "x", "x")]
ROWS += [(1004, "a-very_long.Text " * 30000, "x", "x")]
TARGET = [("w1 w2 w3 É1 text",), (None,), ("same",)]


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 500 for r in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_ranks_equal_a_plain_sort(spark, longest, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 1000)
    found = [(r[0], *features(r[1], longest)) for r in ROWS]
    corpus, target = Counter(b for _, _, f in found for b in f), Counter(b for (t,) in TARGET for b in features(t, longest)[1])
    s, t = sum(corpus.values()) + 500, sum(target.values()) + 500
    gain = [math.floor(1000 * math.log((target[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(500)]
    want, drawn = [], []
    for key, n_words, buckets in found:
        share = (int(hashlib.sha256(f"9:{'' if key is None else key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gain[b] for b in buckets)
        want.append([key, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None])
        if n_words >= 20:
            drawn.append(want[-1])
    drawn.sort(key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for i, r in enumerate(drawn[: len(drawn) * 30 // 100]):
        r[4] = i + 1
    df, wanted = spark.createDataFrame(ROWS, SCHEMA).repartition(5), spark.createDataFrame(TARGET, "text string")
    got = resampling.importance_ranks(df, wanted, percent=30, longest_run=longest, buckets=500, seed=9).collect()
    assert sorted(map(str, map(list, got))) == sorted(map(str, want))


def test_drawn_rows_keep_all_columns(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rows = resampling.resampled(df, spark.createDataFrame(TARGET, "text string"), percent=100, min_words=0)
    assert rows.columns == df.columns and sorted(map(str, rows.collect())) == sorted(map(str, df.collect()))


def test_empty_tables(spark):
    none, empty = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")
    assert resampling.importance_ranks(none, empty).collect() == []
    assert resampling.importance_ranks(spark.createDataFrame(ROWS, SCHEMA), empty).count() == len(ROWS)
