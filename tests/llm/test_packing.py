import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm import packing
from panelspark.llm.tokens import ByteBpe

SCHEMA = "doc_id long, text string, piece string"
ROWS = [(1, None, "x"), (2, "", "x"), (None, "a b  c\n\n d", "x"), (3, "word " * 50, "x"), (3, "word " * 50, "x"), (4, "one two three " * 20, None)]
ROWS += [(10 + i, "alpha beta gamma delta " * (i % 7 + 1), "x") for i in range(60)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def ids_of(folder, text):
    return [*Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text or "", add_special_tokens=False).ids, 2]


def test_cached_ids_equal_the_tokenizer(folder):
    bpe = ByteBpe(folder)
    texts = ["", " ", "a", " a", "a ", "a  b", "a   b", "a\n b", "a \n b", "x  y", "it's 's ' s", "a b  c", "12 3,4 €5", "<|endoftext|> a", "héé 😀 ñ", "tab\t x \x1c y"]
    for text in texts:
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == ids_of(folder, text)[:-1], repr(text)


def check_packing(rows, got, folder, capacity):
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    want = []
    for doc, text, _ in rows:
        ids = ids_of(folder, text)
        first = len(ids) % capacity or capacity
        cuts = [0, *range(first, len(ids), capacity), len(ids)]
        want += [(doc, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    return len(sequences), -(-sum(w[3] for w in want) // capacity)


@pytest.mark.parametrize("parts", [1, 13])
def test_pieces_fill_sequences_without_gaps(spark, folder, parts):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(parts)
    made, least = check_packing(ROWS, packing.pack(df, capacity=32).collect(), folder, 32)
    assert made <= least * 1.1 + 2


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0


def test_leftovers_of_many_tasks_are_merged(spark):
    rows = [(b, b, 0, 300, b) for b in range(30)]
    left = spark.createDataFrame(rows, "origin long, bin long, shift long, filled long, node int")
    got = packing.merge_leftovers(left, 1024).groupBy("into").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("shift")).alias("at")).collect()
    assert len(got) <= 13 and sum(r.n for r in got) == 30
    assert all(r["at"] == [300 * i for i in range(r.n)] for r in got)
