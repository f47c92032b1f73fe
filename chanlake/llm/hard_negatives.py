"""Hard negatives for contrastive training, found by exact integer scores.

Vectors are scaled to whole numbers and scored by the method of the Four
Russians. For every eight dimensions an anchor has a table of the sums of all
256 subsets of its components. A candidate is kept as packed bit planes: one byte
holds one bit of each of eight components, and is the index of such a subset. A
score is the looked-up sums, shifted by their plane's weight and added.

Candidates are dealt to slices that fit in memory, and every anchor visits every
slice. A slice answers with its best few rows, so what leaves it does not depend
on its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 1 << 17
BLOCK_ROWS = 2048
ANCHORS_AT_ONCE = 64
LARGEST = 1 << 27
FOUND = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row per vector, each component times ``scale`` and rounded down; short vectors end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    rows = np.zeros((len(lengths), max(lengths, default=0)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return rows


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of eight dimensions and row; plane 0 is the sign, the last has weight 1."""
    bits = int(np.abs(rows).max(initial=1)).bit_length() + 1
    groups = -(-rows.shape[1] // 8)
    planes = [np.packbits((rows >> b & 1).astype(np.uint8), axis=1).reshape(-1, groups).T for b in range(bits - 1, -1, -1)]
    return np.ascontiguousarray(planes)


def subset_sums(anchors: np.ndarray, groups: int) -> np.ndarray:
    """Sums by group of eight dimensions, subset and anchor."""
    wide = np.zeros((len(anchors), 8 * groups), np.int64)
    shared = min(wide.shape[1], anchors.shape[1])
    wide[:, :shared] = anchors[:, :shared]
    subsets = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    return np.stack([subsets @ wide[:, 8 * g : 8 * g + 8].T for g in range(groups)]) if groups else np.zeros((0, 256, len(anchors)), np.int64)


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Scores by anchor and row."""
    largest = int(np.abs(sums).max(axis=(1, 2), initial=0).sum()) << len(planes)
    sums = sums.astype(np.int32 if largest < 1 << 31 else np.int64)
    out = np.empty((sums.shape[2], planes.shape[2]), sums.dtype)
    for start in range(0, planes.shape[2], BLOCK_ROWS):
        block = planes[:, :, start : start + BLOCK_ROWS]
        total = np.zeros((block.shape[2], sums.shape[2]), sums.dtype)
        looked_up = np.empty_like(total)
        for number, plane in enumerate(block):
            total <<= 1
            for table, subset in zip(sums, plane, strict=True):
                total += np.take(table, subset, axis=0, out=looked_up, mode="clip")
            if number == 0:
                np.negative(total, out=total)
        out[:, start : start + BLOCK_ROWS] = total.T
    return out


def highest(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the highest scores, equal ones by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > most:
        at = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return at[np.lexsort((ids[at], -scores[at].astype(np.int64)))[:most]]


class SliceSearch:
    """Answers anchors from one slice of candidates, which come first.

    Rows are vec_id, label, embedding and ``ranges``: null for a candidate, else
    what an anchor asks for. A range without a positive takes any score, another
    takes those from ``low`` to ``high`` hundredths of the positive's.
    """

    def __init__(self, same_label: bool, most: int, scale: int, low: int = 0, high: int = 0) -> None:
        self.same_label, self.most, self.scale, self.low, self.high = same_label, most, scale, low, high

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, slice_ = [], None
        for batch in batches:
            asks = pc.is_valid(batch["ranges"])
            held.append(batch.filter(pc.invert(asks)))
            anchors = batch.filter(asks)
            if anchors.num_rows:
                if slice_ is None:
                    rows = pa.Table.from_batches(held).combine_chunks()
                    ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
                    vectors = rows["embedding"].combine_chunks() if rows.num_rows else pa.array([], rows.schema.field("embedding").type)
                    slice_ = ids, labels, bit_planes(whole_numbers(vectors, self.scale))
                    held = []
                yield from self.answer(anchors, *slice_)

    def answer(self, anchors: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, planes: np.ndarray) -> Iterator[pa.RecordBatch]:
        of_label = anchors["label"].to_numpy(zero_copy_only=False)
        for label in np.unique(of_label):
            mine = np.flatnonzero((labels == label) == self.same_label)
            some, some_ids = planes[:, :, mine], ids[mine]
            group = anchors.filter(pa.array(of_label == label))
            for start in range(0, group.num_rows, ANCHORS_AT_ONCE):
                part = group.slice(start, ANCHORS_AT_ONCE)
                sums = subset_sums(whole_numbers(part["embedding"], self.scale), planes.shape[1])
                scores = inner_products(sums, some)
                found = [
                    (anchor, wanted["positive_id"], wanted["score"], int(some_ids[i]), int(row[i]))
                    for anchor, ranges, row in zip(part["vec_id"].to_pylist(), part["ranges"].to_pylist(), scores, strict=True)
                    for wanted in ranges
                    for i in self.pick(anchor, wanted["score"], row, some_ids)
                ]
                columns = zip(*found, strict=True) if found else [[]] * len(FOUND)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=FOUND)

    def pick(self, anchor: int, positive_score: int | None, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        allowed = ids != anchor
        if positive_score is not None:
            allowed &= (scores >= -(-self.low * positive_score // 100)) & (scores <= self.high * positive_score // 100)
        at = np.flatnonzero(allowed)
        return at[highest(scores[at], ids[at], self.most)]


def _search(rows: DataFrame, anchors: DataFrame, slices: int, search: SliceSearch) -> DataFrame:
    """The first rows of all slices for every range that an anchor asks for, with their ``rank``."""
    columns = ("slice", "vec_id", "label", "embedding", "ranges")
    candidates = rows.withColumn("slice", (F.monotonically_increasing_id() % slices).cast("int"))
    candidates = candidates.withColumn("ranges", F.lit(None).cast(anchors.schema["ranges"].dataType))
    visits = anchors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    dealt = candidates.select(*columns).unionByName(visits.select(*columns)).repartitionById(slices, F.col("slice"))
    found = dealt.sortWithinPartitions(F.col("ranges").isNotNull()).mapInArrow(search, ", ".join(f"{c} long" for c in FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= search.most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score almost as high.

    ``vectors`` has vec_id, embedding and label; other columns are left out. An
    anchor's positives are the ``positives`` rows of its label with the highest
    scores. Its negatives for one of them are the ``negatives`` highest-scoring
    rows of other labels between ``low`` and ``high`` hundredths of the
    positive's score. Equal scores go by smaller vec_id.

    Rows without a label, without a vector, or with a component that is null or
    not finite take no part. A repeated row is a candidate each time but an
    anchor once, and no anchor meets rows of its own id; of different anchors
    with one id, the least by label and vector counts. Shorter vectors count as
    ending in zeros. Scaled components are held to 2^27 either way, so that
    scores fit in 64 bits. No rows, no result.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    rows = rows.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~unusable)
    slices = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // SLICE_ROWS))

    anchors = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    any_score = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("score")))
    near = _search(rows, anchors.withColumn("ranges", any_score), slices, SliceSearch(True, positives, scale))
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), "score")).alias("ranges"))
    found = _search(rows, anchors.join(ranges, "vec_id"), slices, SliceSearch(False, negatives, scale, low, high))
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
