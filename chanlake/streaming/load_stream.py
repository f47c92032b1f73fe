"""Continuous load: harvests committed to the lake flow into the warehouse.

The lake's commit log (``_harvests``) is an append-only folder, so it can be
read as a stream: each micro-batch names the harvests committed since the
last one, and again each harvest that later gained records. Those harvests are
read from the lake and loaded with the same ordered, all-or-nothing rules as the
batch load; channels already decided are skipped, so a replayed micro-batch
loads nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chanlake.plans.load import load_lake_to_warehouse
from chanlake.sources.lake import COMMIT_SCHEMA, COMMITS, read_lake
from chanlake.sources.warehouse import read_decisions


def load_batch(spark: SparkSession, committed: DataFrame, batch_id: int, lake_root: str, warehouse_root: str) -> None:
    """Load what is new in the harvests committed in one micro-batch."""
    ids = committed.select("harvest_id").distinct()
    lake = {d: frame.join(ids, "harvest_id", "left_semi") for d, frame in read_lake(spark, lake_root).items()}
    load_lake_to_warehouse(spark, lake, warehouse_root)


def start_load_stream(
    spark: SparkSession,
    lake_root: str,
    warehouse_root: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading harvests as the lake commits them."""
    commits = spark.readStream.schema(COMMIT_SCHEMA).parquet(f"{lake_root}/{COMMITS}")
    writer = commits.writeStream.foreachBatch(
        lambda batch, batch_id: load_batch(spark, batch, batch_id, lake_root, warehouse_root)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_decisions(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Decisions of every harvest loaded by the stream so far."""
    return read_decisions(spark, warehouse_root)
