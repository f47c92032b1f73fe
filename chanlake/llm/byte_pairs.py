"""Byte-level BPE token ids of whole texts, from a file of ranks."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from chanlake.llm.pieces import Memo, Splitter

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
QUICK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""


def token_ranks(ranks: bytes) -> dict[bytes, int]:
    """Each token's rank, which is its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class BytePairs:
    """Encodes texts to the bytes of little-endian unsigned 32-bit ids.

    The end-of-text mark is one token, its id the number of ranks.
    """

    def __init__(self, ranks: bytes) -> None:
        table = token_ranks(ranks)
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.end = len(table).to_bytes(4, "little")
        self.split = Splitter(PATTERN, QUICK_PATTERN)
        self.ids = Memo(lambda piece: b"".join(i.to_bytes(4, "little") for i in encoding.encode_ordinary(piece)))

    def encode(self, text: str | None) -> bytes:
        parts = (text or "").split(END_OF_TEXT)
        return self.end.join([b"".join(map(self.ids.__getitem__, self.split(part))) for part in parts])


@lru_cache(maxsize=1)
def byte_pairs(ranks: bytes) -> BytePairs:
    """One encoder per Python worker, kept from task to task."""
    return BytePairs(ranks)


def read_ranks(tokenizer_dir: str) -> bytes:
    """The ranks, read where the job is planned; executors get them with the code."""
    with open(f"{tokenizer_dir}/{RANKS_FILE}", "rb") as file:
        return file.read()


def token_count(text: Column, ranks: bytes) -> Column:
    """Number of tokens of each whole text; 0 for null."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_pairs(ranks)
        for texts in batches:
            yield pd.Series([len(encoder.encode(t)) // 4 for t in texts], dtype="int64")

    return count(text)
