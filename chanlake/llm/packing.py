"""Packing documents into fixed-length training sequences, best fit first."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.llm.byte_pairs import byte_pairs
from chanlake.llm.words import chunks
from chanlake.sources.workspace import materialize

GROUP_PIECES = 100_000
PIECES = "array<struct<start: long, length: long, ids: binary>>"


def token_pieces(text: Column, ranks: bytes, capacity: int, separator: int) -> Column:
    """A document's tokens, ended by ``separator``, in pieces of at most ``capacity``.

    Only longer documents are cut; all pieces but the first are full. ``ids``
    are little-endian unsigned 32-bit numbers. Null counts as empty: one piece
    with the separator alone.
    """

    @F.pandas_udf(PIECES)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, end = byte_pairs(ranks), separator.to_bytes(4, "little")
        for batch in batches:
            texts = batch.tolist()
            for first, last in chunks(texts):
                yield pd.Series([_cut(encoder.encode(t) + end, capacity) for t in texts[first:last]], dtype=object)

    return cut(text)


def _cut(ids: bytes, capacity: int) -> list[dict]:
    n = len(ids) // 4
    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
    return [{"start": a, "length": b - a, "ids": ids[4 * a : 4 * b]} for a, b in zip(edges, edges[1:], strict=False)]


class OpenBins:
    """Bins by remaining capacity, under a segment tree that counts the open ones."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = {}

    def add(self, bin_: int, room: int) -> None:
        self.bins.setdefault(room, []).append(bin_)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Takes out the bin with the least room of at least ``length``: its number and its room."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.bins[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's bin and its offset there, taking pieces from the longest down."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins, used = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_bins.tightest(length)
        if found is None:
            found = used, capacity
            used += 1
        bins[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            open_bins.add(found[0], found[1] - length)
    return bins, offsets


def pack(spark: SparkSession, pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: pieces of a sequence follow each other without gaps.

    Pieces are dealt at random into groups of about ``GROUP_PIECES``, each with
    the same mix of lengths, and every group is packed on its own; against one
    packing of all this costs less than a sequence per group. Other columns
    pass through; lengths lie between 1 and ``capacity``. No pieces, no rows.
    """
    stored = materialize(spark, pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, math.ceil(stored.count() / GROUP_PIECES))
    group = next(name for name in ("group", *map("group{}".format, range(len(stored.columns)))) if name not in stored.columns)
    dealt = stored.withColumn(group, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def place(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        bins, offsets = best_fit_decreasing(rows[length].to_numpy().astype(np.int64), capacity)
        rows = rows.drop_columns([group])
        return rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column("offset", pa.array(offsets))

    schema = T.StructType([*stored.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.groupBy(group).applyInArrow(place, schema)
