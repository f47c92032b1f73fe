"""Channels that share their commenters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.sources.workspace import materialize

BLOCK_CHANNELS = 2048
PAIRS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 128


def audience_overlap(spark: SparkSession, lake_comments: DataFrame, min_overlap: float = 0.05) -> DataFrame:
    """Pairs of channels whose overlap, shared authors over all authors of both, is at least ``min_overlap``.

    An audience is a channel's distinct authors over all harvests; NULL authors
    and channels don't count. Authors who write almost everywhere pair nearly all
    channels, so pairs are never rows of their own before they are counted: channels
    are dealt to blocks, and for each two blocks a task counts the shared authors of
    all their pairs in one matrix. Its memory depends on the size of a block alone.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    members = lake_comments.filter("channel_id is not null and comment_author is not null")
    members = materialize(spark, members.select("channel_id", F.col("comment_author").alias("author")).distinct(), "audiences")
    sizes = materialize(spark, members.groupBy("channel_id").agg(F.count("*").alias("audience")), "audience_sizes")
    blocks = max(1, math.ceil(sizes.count() / BLOCK_CHANNELS))
    placed = sizes.withColumn("block", F.pmod(F.xxhash64("channel_id"), F.lit(blocks)).cast("int"))
    placed = placed.withColumn("cell", F.row_number().over(Window.partitionBy("block").orderBy("channel_id")) - 1)
    placed = materialize(spark, placed, "channel_blocks")

    # Each author's channels by block, and each block's channels in the order of their cells.
    written = members.join(placed, "channel_id").groupBy("author", "block").agg(F.collect_list("cell").alias("cells"))
    written = materialize(spark, written, "channels_by_author")
    channel = F.struct("channel_id", "audience").alias("channel")
    listed = placed.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("cell", channel))).alias("channels"))

    x, y = (written.select("author", F.col("block").alias(f"block_{s}"), F.col("cells").alias(f"cells_{s}")) for s in "xy")
    both = (F.col("block_x") < F.col("block_y")) | ((F.col("block_x") == F.col("block_y")) & (F.size("cells_x") > 1))
    together = x.join(y, "author").filter(both).drop("author")
    x, y = (listed.select(F.col("block").alias(f"block_{s}"), F.col("channels.channel").alias(f"channels_{s}")) for s in "xy")
    rows = together.unionByName(x.join(y, F.col("block_x") <= F.col("block_y")), allowMissingColumns=True)

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, channels = np.zeros((0, 0), np.int32), None
        for batch in batches:
            for i in np.flatnonzero(batch["channels_x"].is_valid()):
                channels = [batch[c][int(i)].values for c in ("channels_x", "channels_y")]
            batch = batch.filter(batch["cells_x"].is_valid())
            if batch.num_rows:
                shared = count_pairs(shared, batch["cells_x"], batch["cells_y"])
        audiences = [c.field("audience").to_numpy() for c in channels]
        for start in range(0, len(shared), ROWS_AT_ONCE):
            i, j = np.nonzero(shared[start : start + ROWS_AT_ONCE])
            i += start
            n = shared[i, j].astype(np.int64)
            wanted = n / (audiences[0][i] + audiences[1][j] - n) >= min_overlap
            if key[0] == key[1]:
                wanted &= i < j  # within a block, each pair has two cells
            found = [c.take(pa.array(at[wanted])) for c, at in zip(channels, (i, j), strict=True)]
            yield pa.RecordBatch.from_arrays([*found, pa.array(n[wanted])], ["x", "y", "shared"])

    of_channel = "struct<channel_id: string, audience: bigint>"
    counted = rows.groupBy("block_x", "block_y").applyInArrow(count, f"x {of_channel}, y {of_channel}, shared bigint")
    counted = counted.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "shared")
    return counted.select(
        F.col("a.channel_id").alias("channel_a"),
        F.col("b.channel_id").alias("channel_b"),
        F.col("a.audience").alias("audience_a"),
        F.col("b.audience").alias("audience_b"),
        "shared",
        (F.col("shared") / (F.col("a.audience") + F.col("b.audience") - F.col("shared"))).alias("overlap"),
    )


def count_pairs(shared: np.ndarray, cells_x: pa.ListArray, cells_y: pa.ListArray) -> np.ndarray:
    """``shared``, enlarged where needed, plus one at (x, y) for every x and y of the same row."""
    sizes_x, sizes_y = (pc.list_value_length(c).to_numpy() for c in (cells_x, cells_y))
    x, y = (pc.list_flatten(c).to_numpy() for c in (cells_x, cells_y))
    height, width = max(len(shared), x.max() + 1), max(shared.shape[1], y.max() + 1)
    if shared.shape != (height, width):
        shared = np.pad(shared, ((0, height - len(shared)), (0, width - shared.shape[1])))
    partners = np.repeat(sizes_y, sizes_x).astype(np.int64)
    first = np.repeat(np.cumsum(sizes_y) - sizes_y, sizes_x)
    ends = np.cumsum(partners)
    cuts = np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1], PAIRS_AT_ONCE)).tolist()
    for start, end in zip([0, *cuts], [*cuts, len(x)], strict=True):
        n = partners[start:end]
        place = np.arange(n.sum()) + np.repeat(first[start:end] - np.cumsum(n) + n, n)
        np.add.at(shared.reshape(-1), np.repeat(x[start:end].astype(np.int64), n) * width + y[place], 1)
    return shared
