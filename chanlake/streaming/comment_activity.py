"""Hourly comment activity per video, kept up to date as lake comments stream in.

The stream keeps one row per distinct ``(video_id, hour_start, comment_id)``:
Spark's streaming de-duplication holds the keys seen so far in the state
store, and the Parquet file sink writes each new key exactly once, recorded
in its commit log. Counting those rows per video and hour gives the
activity. There is no watermark on purpose: comments that arrive long after
their hour (a late harvest) must still count, so the state keeps every key;
for very large lakes use the RocksDB state store provider.

Progress lives in the checkpoint folder, so a stopped stream resumes where
it left off and replays nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chanlake import schemas

ACTIVITY_KEYS = T.StructType(
    [
        T.StructField("video_id", T.StringType(), True),
        T.StructField("hour_start", T.TimestampNTZType(), True),
        T.StructField("comment_id", T.StringType(), True),
    ]
)


def hour_start(ts: Column) -> Column:
    """The zoneless hour a zoneless time falls in, independent of the session zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def comment_keys(comments: DataFrame) -> DataFrame:
    """Distinct comment keys per video and hour; works on a stream or a table."""
    return (
        comments.filter(
            F.col("video_id").isNotNull()
            & F.col("comment_published_date").isNotNull()
            & F.col("comment_id").isNotNull()
        )
        .select("video_id", hour_start(F.col("comment_published_date")).alias("hour_start"), "comment_id")
        .dropDuplicates(["video_id", "hour_start", "comment_id"])
    )


def start_comment_activity(
    spark: SparkSession,
    comments_path: str,
    sink_path: str,
    checkpoint_path: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over a folder of lake comment files.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running and picks up new files as they are appended.
    """
    stream = (
        spark.readStream.schema(schemas.LAKE_COMMENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(comments_path)
    )
    writer = (
        comment_keys(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def comment_activity(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current counts of distinct comments per video and hour, from the stream's sink."""
    keys = spark.read.schema(ACTIVITY_KEYS).parquet(sink_path)
    return keys.groupBy("video_id", "hour_start").agg(F.count(F.lit(1)).alias("comments"))
