"""Byte-level BPE token ids with a word cache."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
# The vocabulary's own rule for cutting text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

# Only a space before a visible character is a sure cut; runs of white space are encoded whole.
UNSURE_CUT = re.compile(r" (?:\s|$)")
CACHE_WORDS = 400_000


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder with the vocabulary files: the argument, else the environment variable TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


class WordCache(dict):
    """Ids (little-endian unsigned 32-bit, as bytes) of words after `prefix`; emptied when full."""

    def __init__(self, encoding: tiktoken.Encoding, prefix: str):
        self.encoding, self.prefix = encoding, prefix

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = np.array(self.encoding.encode_ordinary(self.prefix + word), "<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


class ByteBpe:
    """Encodes texts to the ids of `byte_bpe_50k.json`.

    The ids are those of the vocabulary's tokenizer.  Words after a single
    space are looked up in a cache, which is several times faster on prose.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.path = os.path.join(folder, f"{VOCABULARY}.json")
        self.first, self.later = WordCache(self.encoding, ""), WordCache(self.encoding, " ")

    def encode(self, text: str) -> bytes:
        """All ids of `text` as little-endian unsigned 32-bit integers."""
        if SPECIAL in text:
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if UNSURE_CUT.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        head, *words = text.split(" ")
        return self.first[head] + b"".join(map(self.later.__getitem__, words))
