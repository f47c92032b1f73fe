"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources.workspace import materialize


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (a, b) that is not itself the least of its component.

    Each pass joins every node's neighbours to the least of them, first the
    larger neighbours, then the smaller ones, until all nodes hang on their
    root. Passes grow with the logarithm of the graph; a node with very many
    neighbours only meets grouped minima and joins.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node > root").distinct()
    seen = None
    while True:
        edges = materialize(spark, _small_star(_large_star(edges)), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours go to the least neighbour of each node."""
    least = edges.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("least"))
    moved = edges.join(least, edges["root"] == least["hub"], "left")
    return moved.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Smaller neighbours, and the node itself, go to the least of them."""
    least = edges.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("least"))
    joined = edges.join(least, edges["node"] == least["hub"])
    pairs = joined.select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("root").alias("node"), "least"))).alias("e"))
    return pairs.select("e.node", F.col("e.least").alias("root")).filter("node > root").distinct()
