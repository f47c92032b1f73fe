"""Document fingerprints by order MinHash.

A text's k-mers are its runs of ``KMER`` characters, numbered where they repeat:
the second "and t" differs from the first. Each is hashed and dealt to one of
``LANES`` lanes. A lane selects its ``PICKED`` k-mers with the least hashes, puts
them back into text order and hashes that tuple. Two texts agree in a lane only
if they share these k-mers in the same order, so the share of equal lanes falls
with edits and with moved passages alike.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from chanlake.llm.pieces import Memo
from chanlake.llm.words import mix

KMER = 6
LANES = 64
PICKED = 2
LONG_TEXT = 32 * LANES
_DIGITS = 8
_EMPTY = "0" * _DIGITS
_FACTORS = np.cumprod(np.full(KMER, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def fingerprint(text: str | None) -> str:
    """Eight hexadecimal digits per lane; a lane without k-mers, as in short texts, is all zeros.

    A text shorter than a k-mer is one k-mer; null and empty texts have none.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return _EMPTY * LANES
    n = max(1, len(points) - KMER + 1)
    letters, hashes = mix(points.astype(np.uint64)), np.zeros(n, np.uint64)
    for k in range(min(KMER, len(points))):
        hashes += letters[k : k + n] * _FACTORS[k]
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    numbers = np.arange(n) - np.repeat(first, np.diff(first, append=n))
    values = mix(ordered + mix(numbers.astype(np.uint64) + np.uint64(1)))
    if n > LONG_TEXT:  # the least of a lane are among the least of all, if these hold enough of every lane
        least = np.argpartition(values, 16 * LANES)[: 16 * LANES]
        if np.bincount((values[least] % np.uint64(LANES)).astype(np.int64), minlength=LANES).min() >= PICKED:
            values, order = values[least], order[least]
    lanes = values % np.uint64(LANES)
    ranked = np.lexsort((values, lanes))
    values, order, lanes = values[ranked], order[ranked], lanes[ranked].astype(np.int64)
    starts = np.searchsorted(lanes, np.arange(LANES))
    picked = np.flatnonzero(np.arange(len(lanes)) - starts[lanes] < PICKED)
    picked = picked[np.lexsort((order[picked], lanes[picked]))]
    out = np.zeros(LANES, np.uint64)
    place = np.arange(len(picked)) - np.searchsorted(lanes[picked], lanes[picked])
    for k in range(PICKED):
        at = picked[place == k]
        out[lanes[at]] = mix(out[lanes[at]] + values[at])
    return "".join([f"{v:08x}" for v in (out >> np.uint64(32)).tolist()])


_known = Memo(lambda _: "", 20_000)


def _remembered(text: str | None) -> str:
    """The fingerprint, computed once for texts that a worker meets again soon."""
    key = hashlib.blake2b((text or "").encode("utf-8", "surrogatepass"), digest_size=16).digest()
    if not _known[key]:
        _known[key] = fingerprint(text)
    return _known[key]


def fingerprints(text: Column) -> Column:
    """Fingerprints of whole texts; equal texts have equal ones."""

    @F.pandas_udf("string")
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series([_remembered(t) for t in texts], dtype=object)

    return sign(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal lanes, from 0 to 1, among those in which either text has k-mers; 1 if neither has any."""
    lanes = F.sequence(F.lit(1), F.lit(LANES * _DIGITS - _DIGITS + 1), F.lit(_DIGITS))
    in_a, in_b = (lambda at, c=c: c.substr(at, F.lit(_DIGITS)) for c in (a, b))
    used = F.size(F.filter(lanes, lambda at: (in_a(at) != _EMPTY) | (in_b(at) != _EMPTY)))
    equal = F.size(F.filter(lanes, lambda at: (in_a(at) != _EMPTY) & (in_a(at) == in_b(at))))
    return F.when(a == b, 1.0).otherwise(equal / F.greatest(used, F.lit(1)))
