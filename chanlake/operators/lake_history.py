"""Views of the lake's history: snapshots, counter growth, harvest audits, tags.

The lake keeps every harvest, so a channel or video appears once per harvest
that saw it (and more often when a harvest was appended twice). These views
pick the first or latest observation per entity with grouped aggregates over
structs ordered by harvest time, which combine map-side before shuffling:
a channel harvested thousands of times never sends all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def harvest_times(lake_channels: DataFrame) -> DataFrame:
    """Each harvest's time: the earliest ``harvested_at`` of its channel records."""
    return lake_channels.groupBy("harvest_id").agg(F.min("harvested_at").alias("harvest_time"))


def latest_channel_snapshot(lake_channels: DataFrame) -> DataFrame:
    """Each channel's name and counters as of its latest harvest.

    Latest means greatest ``harvested_at``, then ``harvest_id``, then views,
    subscribers and name, so the pick is deterministic even among copies.
    """
    latest = F.max(
        F.struct(
            "harvested_at", "harvest_id", "channel_views", "subscription_count", "channel_name"
        )
    )
    return (
        lake_channels.groupBy("channel_id")
        .agg(latest.alias("_l"), F.count_distinct("harvest_id").alias("harvests"))
        .select(
            "channel_id",
            F.col("_l.harvest_id").alias("harvest_id"),
            F.col("_l.harvested_at").alias("harvested_at"),
            F.col("_l.channel_name").alias("channel_name"),
            F.col("_l.subscription_count").alias("subscription_count"),
            F.col("_l.channel_views").alias("channel_views"),
            F.col("harvests").cast("bigint").alias("harvests"),
        )
    )


def _video_harvests(lake_channels: DataFrame, lake_videos: DataFrame) -> DataFrame:
    """One row per (video, harvest): the harvest's time and counter maxima.

    Videos of harvests without channel records have no harvest time and are
    left out. The harvest table has one row per harvest, so the planner may
    broadcast it.
    """
    times = harvest_times(lake_channels)
    return (
        lake_videos.filter(F.col("video_id").isNotNull())
        .join(times, "harvest_id")
        .groupBy("video_id", "harvest_id")
        .agg(
            F.max("harvest_time").alias("harvest_time"),
            F.max("channel_id").alias("channel_id"),
            F.max("view_count").alias("view_count"),
            F.max("like_count").alias("like_count"),
            F.max("comment_count").alias("comment_count"),
        )
    )


def latest_video_snapshot(lake_channels: DataFrame, lake_videos: DataFrame) -> DataFrame:
    """Each video's counters as of the latest harvest that saw it."""
    per_harvest = _video_harvests(lake_channels, lake_videos)
    latest = F.max(
        F.struct("harvest_time", "harvest_id", "channel_id", "view_count", "like_count", "comment_count")
    )
    return (
        per_harvest.groupBy("video_id")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("harvests"))
        .select(
            "video_id",
            F.col("_l.channel_id").alias("channel_id"),
            F.col("_l.harvest_id").alias("harvest_id"),
            F.col("_l.harvest_time").alias("harvested_at"),
            F.col("_l.view_count").alias("view_count"),
            F.col("_l.like_count").alias("like_count"),
            F.col("_l.comment_count").alias("comment_count"),
            F.col("harvests").cast("bigint").alias("harvests"),
        )
    )


def video_counter_growth(lake_channels: DataFrame, lake_videos: DataFrame) -> DataFrame:
    """How much each video's views and likes grew between its first and latest harvest."""
    per_harvest = _video_harvests(lake_channels, lake_videos)
    obs = F.struct("harvest_time", "harvest_id", "view_count", "like_count")
    return (
        per_harvest.groupBy("video_id")
        .agg(F.min(obs).alias("_f"), F.max(obs).alias("_l"))
        .select(
            "video_id",
            F.col("_f.harvest_id").alias("first_harvest_id"),
            F.col("_l.harvest_id").alias("last_harvest_id"),
            F.col("_f.view_count").alias("views_first"),
            F.col("_l.view_count").alias("views_last"),
            (F.col("_l.view_count") - F.col("_f.view_count")).alias("views_gained"),
            F.col("_f.like_count").alias("likes_first"),
            F.col("_l.like_count").alias("likes_last"),
        )
    )


def channel_counter_growth(lake_channels: DataFrame) -> DataFrame:
    """How much each channel's subscribers and views grew between its first and latest harvest.

    Counters at a time are the maxima over all records at that time.
    """
    per_time = lake_channels.groupBy("channel_id", "harvested_at").agg(
        F.max("subscription_count").alias("subs"), F.max("channel_views").alias("views")
    )
    obs = F.struct("harvested_at", "subs", "views")
    return (
        per_time.filter(F.col("harvested_at").isNotNull())
        .groupBy("channel_id")
        .agg(F.min(obs).alias("_f"), F.max(obs).alias("_l"))
        .select(
            "channel_id",
            F.col("_f.harvested_at").alias("first_harvested_at"),
            F.col("_l.harvested_at").alias("last_harvested_at"),
            F.col("_f.subs").alias("subs_first"),
            F.col("_l.subs").alias("subs_last"),
            (F.col("_l.subs") - F.col("_f.subs")).alias("subs_gained"),
            F.col("_f.views").alias("views_first"),
            F.col("_l.views").alias("views_last"),
            (F.col("_l.views") - F.col("_f.views")).alias("views_gained"),
        )
    )


def _per_harvest(frame: DataFrame, *extra) -> DataFrame:
    """Rows and exact-copy rows per harvest, in one pass over a dataset.

    Identical rows (all columns equal, NULLs equal to NULLs) are first
    counted together, combined map-side, so even a row copied millions of
    times is one group; a group of ``n`` rows holds ``n - 1`` copies.
    """
    groups = frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("harvest_id").agg(
        F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeated"), *extra
    )


def lake_harvest_summary(lake: dict[str, DataFrame]) -> DataFrame:
    """Per harvest: when it ran, channels covered, rows and repeated rows per dataset."""
    channels = _per_harvest(
        lake["channels"],
        F.min("harvested_at").alias("harvested_at"),
        F.count_distinct("channel_id").alias("channels"),
    ).withColumnsRenamed({"rows": "channel_rows", "repeated": "_rep_c"})
    videos = _per_harvest(lake["videos"]).withColumnsRenamed({"rows": "video_rows", "repeated": "_rep_v"})
    comments = _per_harvest(lake["comments"]).withColumnsRenamed({"rows": "comment_rows", "repeated": "_rep_m"})
    out = channels.join(videos, "harvest_id", "full").join(comments, "harvest_id", "full")
    zero = F.lit(0)
    return out.select(
        "harvest_id",
        "harvested_at",
        F.coalesce("channels", zero).cast("bigint").alias("channels"),
        F.coalesce("channel_rows", zero).cast("bigint").alias("channel_rows"),
        F.coalesce("video_rows", zero).cast("bigint").alias("video_rows"),
        F.coalesce("comment_rows", zero).cast("bigint").alias("comment_rows"),
        (F.coalesce("_rep_c", zero) + F.coalesce("_rep_v", zero) + F.coalesce("_rep_m", zero))
        .cast("bigint")
        .alias("repeated_rows"),
    )


def tag_video_counts(lake_videos: DataFrame) -> DataFrame:
    """How many distinct harvested videos carry each tag (exact text)."""
    return (
        lake_videos.filter(F.col("video_id").isNotNull())
        .select("video_id", F.explode("tags").alias("tag"))
        .filter(F.col("tag").isNotNull())
        .distinct()
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("videos"))
    )


def approx_distinct_commenters(lake_comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct comment authors per channel, from mergeable HyperLogLog++ sketches.

    With ``rsd=0.01`` the estimate is within 5% of the exact count with a
    margin of several standard errors, and exact for small channels.
    """
    return (
        lake_comments.filter(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.approx_count_distinct("comment_author", rsd).cast("bigint").alias("commenters"))
    )
