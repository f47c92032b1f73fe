"""Continuous harvest: landed responses stream in, the lake follows.

Each micro-batch of newly landed responses is first kept, as it arrived, in
``<lake>/_landed/batch=<id>/harvest_id=<harvest>`` (rewritten, not appended,
if Spark replays the batch after a failure). The harvests the batch touched are then extracted
again from everything landed for them, so a late response or a retry that
replaces an earlier copy of a key changes the result exactly as it would in
a one-off harvest. In the lake and its quarantine, the new records take the place of
the harvests' earlier ones in one step.

Harvests that have no response yet are harvested when the stream starts, so that
their channels are reported as failed until something lands.

The stream's progress is in its checkpoint folder: after a stop it resumes
with the first batch not yet committed, and because every write of a batch
replaces what that batch wrote, stopping and restarting at any point leaves
the same final lake as one harvest over all responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chanlake import schemas
from chanlake.operators.extract import distinct_requests, harvest_summary
from chanlake.plans.harvest import run_harvest
from chanlake.sources.lake import committed_harvests, create_lake, read_lake, read_quarantine, replace_channels

LANDED = "_landed"


def _landed(spark: SparkSession, lake_root: str) -> DataFrame:
    return spark.read.schema(schemas.RESPONSES).parquet(f"{lake_root}/{LANDED}").select(*schemas.RESPONSES.fieldNames())


def harvest_batch(spark: SparkSession, requests: DataFrame, batch: DataFrame, batch_id: int, lake_root: str) -> None:
    """Land one micro-batch and re-harvest the harvests it touched."""
    batch.select(*schemas.RESPONSES.fieldNames()).write.mode("overwrite").partitionBy("harvest_id").parquet(
        f"{lake_root}/{LANDED}/batch={batch_id}"
    )
    # The harvests this micro-batch touched: a short list, used as a literal
    # filter so that only their landed files are read (partition pruning).
    touched = [r.harvest_id for r in batch.select("harvest_id").distinct().collect()]
    if not touched:
        return
    in_touched = F.col("harvest_id").isin(touched)
    responses = _landed(spark, lake_root).filter(in_touched)
    _harvest(spark, requests.filter(in_touched), responses, lake_root)


def _harvest(spark: SparkSession, requests: DataFrame, responses: DataFrame, lake_root: str) -> None:
    records = run_harvest(spark, requests, responses)
    replace_channels(spark, records, distinct_requests(requests), lake_root)


def harvest_unanswered(spark: SparkSession, requests: DataFrame, lake_root: str) -> None:
    """Report the requested channels of harvests that the lake has not seen yet."""
    create_lake(spark, lake_root)
    unseen = requests.join(committed_harvests(spark, lake_root), "harvest_id", "left_anti")
    if not unseen.isEmpty():
        _harvest(spark, unseen, spark.createDataFrame([], schemas.RESPONSES), lake_root)


def start_harvest_stream(
    spark: SparkSession,
    requests: DataFrame,
    responses_path: str,
    lake_root: str,
    checkpoint_path: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start harvesting from a folder where response files land."""
    harvest_unanswered(spark, requests, lake_root)
    stream = (
        spark.readStream.schema(schemas.RESPONSES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(responses_path)
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: harvest_batch(spark, requests, batch, batch_id, lake_root)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """Records appended and quarantined per harvest, channel and dataset so far."""
    return harvest_summary(read_lake(spark, lake_root), read_quarantine(spark, lake_root))
