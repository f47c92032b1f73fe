"""The byte-level codec against the tiktoken library."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from chanlake.llm import byte_codec, byte_pairs

RANKS = byte_pairs.read_ranks(os.environ.get("TOKENIZER_DIR", ""))
PARTS = ["a", "aaa", "th", "ing", " the", "é", "Σ", "日本", "1", "²", " ", "\n", "\x1c", "'s", "_", "!!", "😀", "<|endoftext|>", "zq" * 50]


def library():
    return tiktoken.Encoding("ranks", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.token_ranks(RANKS), special_tokens={})


def test_every_token_has_a_slot_of_its_own():
    keys = [str(i).encode() for i in range(5000)]
    for n in (0, 1, 2, 7, 5000):
        hashed = byte_codec.PerfectHash(keys[:n])
        assert sorted(map(hashed.slot, keys[:n])) == list(range(n))


def test_ids_equal_the_library():
    codec, encoding, rng = byte_codec.byte_codec(RANKS), library(), random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 15))) for _ in range(3000)]
    characters = [chr(c) for c in range(0, sys.maxunicode + 1, 7) if not 0xD800 <= c < 0xE000]
    texts += ["".join(f"a{c}1{c}! {c}" for c in characters[i : i + 50]) for i in range(0, len(characters), 50)]
    texts += ["".join(rng.choices("abcdefgh", k=20_000))]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, np.uint32).tolist() == encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_odd_rows_come_back(spark):
    rows = [(1, None), (None, ""), (2, "a b"), (2, "a b")]
    coded = spark.createDataFrame(rows, "doc_id long, text string").select("text", byte_codec.encode_and_decode(F.col("text"), RANKS).alias("c"))
    assert all(bytes(r.c.decoded).decode() == (r.text or "") for r in coded.collect())
    assert coded.limit(0).count() == 0
