"""Vectorised word hashing shared by the operators on words and shingles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

WORD, GAP, SENTENCE_END = 0, 1, 2
BLOCK_BYTES = 1 << 18
CHUNK_CHARS = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = b" \t\n\v\f\r"


def white_space_gaps() -> np.ndarray:
    """Byte classes in which only white space parts words."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(_WHITE_SPACE)] = GAP
    return kinds


def letter_words() -> np.ndarray:
    """Byte classes in which words are letters, digits and all non-ASCII characters."""
    kinds = np.full(256, GAP, np.uint8)
    kinds[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = WORD
    kinds[list(b".!?\n")] = SENTENCE_END
    return kinds


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """One random 64-bit value per byte; A-Z share those of a-z."""
    values = np.random.default_rng(20_011).integers(0, 2**64, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(n, b, np.uint64), dtype=np.uint64) for b in (_BASE, inverse))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: Sequence[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``limit`` characters, to bound memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def hash_words(
    texts: Sequence[str | None], kinds: np.ndarray, stem_bytes: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's 64-bit hash, the row it stands in and a running sentence number.

    Words are the longest runs of bytes of class WORD; letters A-Z count as
    a-z. Null and empty texts have no words. The work goes block by block, each
    cut at a gap, so a very long text needs no more memory than its words. With
    ``stem_bytes``, each word is followed by its stem, the hash of so many first
    bytes, or of its last ones if the number is negative.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    row_ends = np.cumsum([len(e) + 1 for e in encoded])
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    hashes, places, sentences = [], [], []
    at = seen = 0
    while at < len(data):
        size = BLOCK_BYTES
        block = kinds[data[at : at + size]]
        while at + size < len(data) and not block.any():  # one word longer than a block
            size *= 2
            block = kinds[data[at : at + size]]
        if at + size < len(data):
            block = block[: np.flatnonzero(block)[-1] + 1]
        edges = np.diff((block == WORD).view(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        up, down = _powers(max(size, BLOCK_BYTES))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_byte_values()[data[at : at + len(block)]] * up[: len(block)], out=sums[1:])
        if stem_bytes:
            from_ = starts if stem_bytes > 0 else np.maximum(ends + stem_bytes, starts)
            to = np.minimum(starts + stem_bytes, ends) if stem_bytes > 0 else ends
            starts, ends = np.column_stack([starts, from_]).ravel(), np.column_stack([ends, to]).ravel()
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + at)
        marks = np.cumsum(block == SENTENCE_END)
        sentences.append(marks[starts] + seen)
        seen += int(marks[-1])
        at += len(block)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.searchsorted(row_ends, np.concatenate(places), "right"), np.concatenate(sentences)
