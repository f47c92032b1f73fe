"""Exact deduplication of texts by Grace hashing.

Rows are shuffled by a hash of their text. Each task fills an open-addressing
table that compares complete texts and keeps one row of each. When the rows no
longer fit in memory, they are partitioned by further bits of the hash into
spill files, and each file is treated in the same way. Copies within a task are
merged before the shuffle, so a text held by a third of all rows arrives once
per task, not once per row.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MEMORY_BYTES = 48 << 20
MAX_DEPTH = 40


class TextTable:
    """An open-addressing table from complete texts to numbers, 0 for the first."""

    def __init__(self, expected: int) -> None:
        self.slots = [-1] * (1 << (2 * expected + 1).bit_length())
        self.texts: list[bytes] = []

    def number(self, key: int, text: bytes) -> int:
        mask = len(self.slots) - 1
        slot = key & mask
        while (held := self.slots[slot]) >= 0:
            if self.texts[held] == text:
                return held
            slot = (slot + 1) & mask
        self.slots[slot] = len(self.texts)
        self.texts.append(text)
        return self.slots[slot]


def fold_case(text: str | None) -> bytes:
    """The text as compared: A-Z in lower case, null as empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def text_digest(text: Column) -> Column:
    """SHA-256 of the text as compared, in lower-case hexadecimal digits."""

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(fold_case(t)).hexdigest() for t in texts], dtype=object)

    return digest(text)


class GraceTable:
    """Keeps one row of each text; ``text`` is the text's position in ``document``."""

    def first_merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``merge`` for rows that have no digest yet; it becomes their first column."""
        return self.merge(map(self._with_digest, batches))

    def _with_digest(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.struct_field(batch["document"], self.text).to_pylist()
        digests = pa.array([hashlib.sha256(fold_case(t)).hexdigest() for t in texts], pa.string())
        return pa.RecordBatch.from_arrays([digests, *batch.columns], ["text_sha256", *batch.schema.names])

    def __init__(self, text: int) -> None:
        self.text = text

    def survivors(self, batches: list[pa.RecordBatch]) -> pa.Table:
        """One row of each text, the one with the largest id, with the group's summed copies."""
        rows = pa.Table.from_batches(batches)
        texts = map(fold_case, pc.struct_field(rows["document"], self.text).to_pylist())
        ids = rows["id"].to_pylist()
        table, best, numbers = TextTable(len(ids)), [], []
        for i, (digest, text) in enumerate(zip(rows["text_sha256"].to_pylist(), texts, strict=True)):
            n = table.number(int(digest[:15], 16), text)
            numbers.append(n)
            if n == len(best):
                best.append(i)
            elif ids[i] is not None and (ids[best[n]] is None or ids[i] > ids[best[n]]):
                best[n] = i
        copies = np.bincount(numbers, rows["copies"].to_numpy()).astype(np.int64)
        kept = rows.take(pa.array(best))
        return kept.set_column(kept.schema.get_field_index("copies"), "copies", pa.array(copies))

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merges copies as far as memory reaches; some may be left."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > MEMORY_BYTES:
                yield from self.survivors(held).to_batches(max_chunksize=1000)
                held, size = [], 0
        if held:
            yield from self.survivors(held).to_batches(max_chunksize=1000)

    def distinct(self, batches: Iterator[pa.RecordBatch], depth: int = 0) -> Iterator[pa.RecordBatch]:
        """One row of each text; what does not fit in memory goes through spill files."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > MEMORY_BYTES:
                merged = self.survivors(held)
                held, size = merged.to_batches(), merged.nbytes
                if size > MEMORY_BYTES // 2 and depth < MAX_DEPTH:
                    yield from self._spilled(held, batches, depth)
                    return
        if held:
            yield from self.survivors(held).to_batches(max_chunksize=1000)

    def _spilled(self, held: list[pa.RecordBatch], rest: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
        """Deals rows to 16 files by the digest's last digits but ``depth``, then treats each file alone."""
        with tempfile.TemporaryDirectory(prefix="dedup-") as folder:
            files = {digit: f"{folder}/{digit}" for digit in "0123456789abcdef"}
            writers = {digit: pa.ipc.new_stream(path, held[0].schema) for digit, path in files.items()}
            for batch in chain(held, rest):
                digits = np.array([d[-1 - depth] for d in batch["text_sha256"].to_pylist()])
                for digit in np.unique(digits):
                    writers[digit].write_batch(batch.filter(pa.array(digits == digit)))
            for writer in writers.values():
                writer.close()
            for path in files.values():
                with pa.OSFile(path) as source, pa.ipc.open_stream(source) as reader:
                    yield from self.distinct(iter(reader), depth + 1)


def distinct_texts(documents: DataFrame, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """The row that stays of each text, and ``copies``, the number of rows with that text.

    Texts are equal when identical after lower-casing A-Z alone; null counts as
    empty. The row with the largest id stays; null ids come last, and of equal
    ids either row. ``document`` holds the row with all its columns, whatever
    their names; ``id`` and ``text_sha256`` stand beside it. No documents, no rows.
    """
    rows = documents.select(
        F.col(f"`{id_}`").alias("id"),
        F.lit(1).cast("long").alias("copies"),
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
    )
    table = GraceTable(documents.columns.index(text))
    schema = StructType([StructField("text_sha256", StringType()), *rows.schema.fields])
    return rows.mapInArrow(table.first_merge, schema).repartition("text_sha256").mapInArrow(table.distinct, schema)
