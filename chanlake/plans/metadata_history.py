"""History of the names, descriptions, tags and other details of channels and videos."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.operators.lake_history import harvest_times

TRACKED = {
    "channels": ("channel_id", ["channel_name", "channel_description", "channel_status", "playlist_id", "playlist_name"]),
    "videos": ("video_id", ["video_name", "video_description", "tags", "thumbnail", "caption_status"]),
}


def versions(records: DataFrame, times: DataFrame, id_: str, tracked: list[str]) -> DataFrame:
    """One row per version of a record: its tracked columns, from when to when, and what changed.

    Each harvest observes a record once, with the greatest of its rows there
    (NULL least), so copies are combined before the shuffle. An observation that
    differs from the one before starts a version; a value that returns does too.
    Records without an id and those of harvests without a time are left out.
    """
    observed = records.filter(F.col(id_).isNotNull()).groupBy(id_, "harvest_id").agg(F.max(F.struct(*tracked)).alias("now"))
    in_time = Window.partitionBy(id_).orderBy("harvest_time", "harvest_id")
    compared = observed.join(times.filter("harvest_time is not null"), "harvest_id").withColumn("before", F.lag("now").over(in_time))
    differing = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in tracked]
    changed = F.when(F.col("before").isNotNull(), F.concat_ws(",", *differing))
    started = compared.withColumn("changed", changed).filter("changed is null or changed != ''")
    return started.select(
        F.col(id_),
        F.row_number().over(in_time).alias("version"),
        F.col("harvest_time").alias("valid_from"),
        F.lead("harvest_time").over(in_time).alias("valid_to"),
        "changed",
        "now.*",
    )


def build_metadata_history(spark: SparkSession, lake: dict[str, DataFrame], folder: str) -> DataFrame:
    """Writes the history of channels and videos to new datasets of ``folder`` and returns a summary of both.

    ``folder/channels`` and ``folder/videos`` hold every version with all tracked
    columns. The summary, read back from them, has the record's name only. An
    existing history is never overwritten: Spark refuses a folder that exists.
    """
    times = harvest_times(lake["channels"])
    summaries = []
    for dataset, (id_, tracked) in TRACKED.items():
        history = versions(lake[dataset], times, id_, tracked)
        history.write.parquet(f"{folder}/{dataset}")
        stored = spark.read.schema(history.schema).parquet(f"{folder}/{dataset}")
        record = [F.lit(dataset).alias("dataset"), F.col(id_).alias("record_id"), "version", F.col(tracked[0]).alias("name")]
        summaries.append(stored.select(*record, "valid_from", "valid_to", "changed"))
    return reduce(DataFrame.unionByName, summaries)
