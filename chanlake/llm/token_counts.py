"""Exact token totals for every context limit, from a histogram of lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024


def length_histogram(documents: DataFrame, tokens: Column) -> DataFrame:
    """``length`` and ``documents``: how many documents have each encoded length."""
    return documents.select(tokens.alias("length")).groupBy("length").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, for every limit that is some document's length.

    Per ``length`` L, ascending: ``documents`` of that length; ``longer``, the
    documents over L; ``whole_tokens`` in documents that fit; ``kept_tokens``
    when longer ones are cut at L; ``quantile``, the share of documents that
    fit. For a limit between two lengths, add ``longer`` for each token above
    the lower one. An empty histogram gives no rows.

    The sums run from the longest length down, within blocks of lengths; only
    the blocks' totals, one row per ``BLOCK`` lengths, are summed in one task.
    """
    tokens = F.col("documents") * F.col("length")
    rows = histogram.withColumn("block", F.floor(F.col("length") / BLOCK))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(tokens).alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("n").over(everything).alias("n_all"),
        F.sum("t").over(everything).alias("t_all"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").select(
        "length",
        "documents",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("n_above")).alias("longer"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("t_above")).alias("longer_tokens"),
        "n_all",
        "t_all",
    )
    return summed.select(
        "length",
        "documents",
        "longer",
        (F.col("t_all") - F.col("longer_tokens")).alias("whole_tokens"),
        (F.col("t_all") - F.col("longer_tokens") + F.col("longer") * F.col("length")).alias("kept_tokens"),
        (1 - F.col("longer") / F.col("n_all")).alias("quantile"),
    )
