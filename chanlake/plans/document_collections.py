"""Moves collections of a document database into a new lake.

The collections ``channels``, ``videos`` and ``comments`` come as exports with one
JSON document per line. Each visit to a channel inserted its channel document
first, then its videos and comments, which name neither the channel nor the time.
Both follow from the order of the object ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake import schemas
from chanlake.plans.load import global_rank
from chanlake.sources import lake as lake_store
from chanlake.sources.workspace import materialize

# Lake column of each key of the stored documents.
KEYS = {
    "channels": {
        "Channel_Id": "channel_id", "Channel_Name": "channel_name", "Subscription_Count": "subscription_count", "Channel_Views": "channel_views",
        "Channel_Description": "channel_description", "Channel_Status": "channel_status", "Playlist_Id": "playlist_id",
    },
    "videos": {
        "Video_Id": "video_id", "Video_Name": "video_name", "Video_Description": "video_description", "Tags": "tags", "PublishedAt": "published_date",
        "View_Count": "view_count", "Like_Count": "like_count", "Dislike_Count": "dislike_count", "Favorite_Count": "favorite_count",
        "Comment_Count": "comment_count", "Duration": "duration_secs", "Thumbnail": "thumbnail", "Caption_Status": "caption_status",
    },
    "comments": {
        "Comment_Id": "comment_id", "Video_Id": "video_id", "Comment_Text": "comment_text", "Comment_Author": "comment_author",
        "Comment_PublishedAt": "comment_published_date",
    },
}


def _value(key: str, kind: T.DataType) -> Column:
    """A document's value in the lake's type; whole numbers may be plain or wrapped, as ``{"$numberLong": "5"}``."""
    if kind == T.LongType():
        return F.regexp_extract(key, r'(-?[0-9]+)"?\}?$', 1).try_cast("long")
    return F.col(key).try_cast(kind) if kind == T.TimestampNTZType() else F.col(key)


def read_collection(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """The documents of an exported collection: ``oid`` and the lake's columns that they hold."""
    types = {f.name: f.dataType for f in schemas.LAKE[collection]}
    texts = [T.StructField(key, types[c] if c == "tags" else T.StringType()) for key, c in KEYS[collection].items()]
    id_ = T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())]))
    documents = spark.read.schema(T.StructType([id_, *texts])).json(path)
    return documents.select(F.col("_id").getField("$oid").alias("oid"), *[_value(k, types[c]).alias(c) for k, c in KEYS[collection].items()])


def with_visit(documents: DataFrame, visits: DataFrame) -> DataFrame:
    """``documents`` with harvest_id and channel_id of the visit (harvest_id, channel_id) last begun before their ``oid``.

    Both are sorted together into ranges of ids. A range that begins within a
    visit takes it from the ranges before, of which only the last visit of each
    is compared. Documents older than all visits are left out.
    """
    begun = visits.select(F.col("harvest_id").alias("oid"), F.struct("harvest_id", "channel_id").alias("visit"))
    rows = documents.unionByName(begun, allowMissingColumns=True).repartitionByRange("oid")
    rows = materialize(documents.sparkSession, rows.withColumn("part", F.spark_partition_id()), "ranges")
    last = rows.groupBy("part").agg(F.max("visit").alias("last"))
    before = last.alias("p").join(last.alias("q"), F.col("q.part") < F.col("p.part"), "left")  # one row per range
    before = before.groupBy("p.part").agg(F.max("q.last").alias("before"))
    so_far = Window.partitionBy("part").orderBy("oid").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("found", F.last("visit", ignorenulls=True).over(so_far)).filter("visit is null").join(before, "part")
    return found.withColumn("found", F.coalesce("found", "before")).filter("found is not null").select(*documents.columns, "found.*")


def import_collections(spark: SparkSession, exports: dict[str, str], lake_root: str) -> DataFrame:
    """Write the exported collections (name to path) into a new lake; one row per visit, read back from it.

    Every channel document becomes a harvest named by its object id, at the time
    held in that id. Playlist names were never stored and become empty.
    """
    channels = read_collection(spark, exports["channels"], "channels").filter("oid is not null").withColumnRenamed("oid", "harvest_id")
    seconds = F.conv(F.substring("harvest_id", 1, 8), 16, 10).cast("long")
    channels = materialize(spark, channels.withColumns({"playlist_name": F.lit(""), "harvested_at": F.timestamp_seconds(seconds)}), "visits")
    records = {"channels": channels}
    for name in ("videos", "comments"):
        documents = read_collection(spark, exports[name], name).filter("oid is not null")
        records[name] = materialize(spark, with_visit(documents, channels), name)
    lake_store.append_lake(spark, records, lake_root)

    stored = lake_store.read_lake(spark, lake_root)
    videos = stored["videos"].groupBy("harvest_id").agg(F.count("*").alias("videos"), F.sum(F.col("view_count").cast("decimal(28,0)")).alias("views"))
    comments = stored["comments"].groupBy("harvest_id").agg(F.count("*").alias("comments"))
    visits = global_rank(stored["channels"].select("harvest_id", "channel_id", "harvested_at"), ["harvest_id"], "visit")
    counts = [F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("videos", "long"), ("comments", "long"), ("views", "decimal(38,0)"))]
    return visits.join(videos, "harvest_id", "left").join(comments, "harvest_id", "left").select(F.col("visit").cast("long"), "channel_id", "harvested_at", *counts)
