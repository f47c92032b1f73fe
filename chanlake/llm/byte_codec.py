"""Byte-level BPE encoding and decoding with a two-tier lookup.

A pre-token that is a token as it stands is found by a minimal perfect hash: each
token of the vocabulary has a slot of its own in a table without gaps, so one
comparison decides. Other pre-tokens are merged from single bytes, which are
linked to their neighbours; a heap gives the pair of the lowest rank, the leftmost
first, and each merge offers its new neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chanlake.llm.byte_pairs import PATTERN, QUICK_PATTERN, token_ranks
from chanlake.llm.pieces import Memo, Splitter

BUCKET_KEYS = 3
TRIES = 512
SPREAD, MIX, WORD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, (1 << 64) - 1  # odd 64-bit numbers, and the largest one


class PerfectHash:
    """Gives each of ``keys`` a slot of its own, from 0 to their number less one.

    Keys are dealt to buckets by their hash. The largest buckets choose first: a
    bucket takes the least shift that puts all its keys into free slots. Buckets
    of one key come last and just name a free slot, as a negative number.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size, self.buckets = len(keys), max(1, len(keys) // BUCKET_KEYS)
        hashes = np.array([xxh3_64_intdigest(k) for k in keys], np.uint64)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=self.buckets))[:-1])
        free = np.ones(self.size, bool)
        self.shifts = [0] * self.buckets
        by_size = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        for b in (b for b in by_size if len(members[b]) > 1):
            self.shifts[b], slots = self._place(hashes[members[b]], free)
            free[slots] = False
        alone = [b for b in by_size if len(members[b]) == 1]
        for b, slot in zip(alone, np.flatnonzero(free).tolist(), strict=True):
            self.shifts[b] = -1 - slot

    def _place(self, hashes: np.ndarray, free: np.ndarray) -> tuple[int, np.ndarray]:
        first = 0
        while True:
            shifts = np.arange(first, first + TRIES, dtype=np.uint64)[:, None] * np.uint64(SPREAD)
            slots = (((hashes ^ shifts) * np.uint64(MIX) >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)
            ordered = np.sort(slots, axis=1)
            fits = np.flatnonzero(free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1))
            if len(fits):
                return first + int(fits[0]), slots[fits[0]]
            first += TRIES

    def slot(self, key: bytes) -> int:
        """The key's slot; any slot for other keys."""
        hashed = xxh3_64_intdigest(key)
        shift = self.shifts[hashed % self.buckets]
        return -1 - shift if shift < 0 else (((hashed ^ shift * SPREAD & WORD) * MIX & WORD) >> 32) % self.size


class ByteCodec:
    """Encodes texts to the bytes of little-endian unsigned 32-bit ids, and back."""

    def __init__(self, ranks: bytes) -> None:
        ids = token_ranks(ranks)
        self.hash = PerfectHash(list(ids))
        self.held: list[tuple[bytes, int]] = [(b"", 0)] * len(ids)
        for token, id_ in ids.items():
            self.held[self.hash.slot(token)] = token, id_
        self.ranks = ids
        self.tokens = {id_: token for token, id_ in ids.items()}
        self.split = Splitter(PATTERN, QUICK_PATTERN)
        self.remembered = Memo(self.encode_piece)

    def find(self, token: bytes) -> int | None:
        held, id_ = self.held[self.hash.slot(token)]
        return id_ if held == token else None

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one pre-token."""
        data = piece.encode()
        whole = self.find(data)
        return np.array(self.merge(data) if whole is None else [whole], "<u4").tobytes()

    def merge(self, data: bytes) -> list[int]:
        """Merges neighbours, the pair that makes the token of the lowest rank first."""
        size, ranks = len(data), self.ranks
        ends, before = list(range(1, size + 1)), list(range(-1, size))  # a part's end by its start, 0 once merged; the start of the part before
        pairs = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(data[i : i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two has been merged with another neighbour
            ends[start], ends[middle], before[end] = end, 0, start
            for left, right in ((before[start], end), (start, ends[end] if end < size else 0)):
                if left >= 0 and right and (rank := ranks.get(data[left:right])) is not None:
                    heappush(pairs, (rank, left, right))
        return [ranks[data[i:end]] for i, end in enumerate(ends) if end]

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.remembered.__getitem__, self.split(text or "")))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def byte_codec(ranks: bytes) -> ByteCodec:
    """One codec per Python worker, kept from task to task."""
    return ByteCodec(ranks)


def encode_and_decode(text: Column, ranks: bytes) -> Column:
    """``ids``, a text's token ids as little-endian unsigned 32-bit integers, and ``decoded``, the bytes they stand for.

    ``ranks`` is the content of a vocabulary file. There are no special tokens:
    their marks in a text are encoded like other characters. Null counts as empty.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = byte_codec(ranks)
        for texts in batches:
            ids = [codec.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": list(map(codec.decode, ids))}, dtype=object)

    return code(text)
