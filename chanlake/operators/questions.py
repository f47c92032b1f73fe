"""The ten reporting questions, and related views of the stored warehouse.

Each question is a function of the warehouse tables (a dict with
``channels``, ``playlists``, ``videos`` and ``comments``) that returns a lazy
DataFrame. Questions follow what their SQL computes, not what their titles
promise: grouping is by channel *name* (namesakes merge), the comment
question reads the reported counter, and so on.

"The chain" is the inner join of videos to playlists on ``playlist_id`` and
of playlists to channels on ``channel_id``. Channels are joined to playlists
first: both hold one row per channel, so the large videos table is shuffled
once (or not at all, when the adaptive planner finds the joined channel side
small enough to broadcast).
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Question titles as the application lists them, keyed by question function.
TITLES = {
    "video_channel_names": "1. What are the names of all the videos and their corresponding channels?",
    "video_count_by_channel": "2. Which channels have the most number of videos, and how many videos do they have?",
    "top_viewed_videos": "3. What are the top 10 most viewed videos and their respective channels?",
    "comment_count_by_video": "4. How many comments were made on each video, and what are their corresponding video names?",
    "most_liked_per_channel": "5. Which videos have the highest number of likes, and what are their corresponding channel names?",
    "likes_dislikes_by_video": "6. What is the total number of likes and dislikes for each video, and what are their corresponding video names?",
    "views_by_channel": "7. What is the total number of views for each channel, and what are their corresponding channel names?",
    "videos_published_in_year": "8. What are the names of all the channels that have published videos in the year 2022?",
    "avg_duration_by_channel": "9. What is the average duration of all videos in each channel, and what are their corresponding channel names?",
    "most_commented_per_channel": "10.Which videos have the highest number of comments, and what are their corresponding channel names?",
}


def chain(wh: dict[str, DataFrame], *video_columns: str) -> DataFrame:
    """Chain rows: the named video columns with the channel name."""
    owners = wh["channels"].select("channel_id", "channel_name").join(
        wh["playlists"].select("playlist_id", "channel_id"), "channel_id"
    )
    return wh["videos"].select("playlist_id", *video_columns).join(
        owners.select("playlist_id", "channel_name"), "playlist_id"
    )


def video_channel_names(wh: dict[str, DataFrame]) -> DataFrame:
    """Every video that reaches a channel through its playlist, with the channel's name."""
    return chain(wh, "video_name").select("video_name", "channel_name")


def video_count_by_channel(wh: dict[str, DataFrame]) -> DataFrame:
    """Chain videos per channel name; all NULL names form one row."""
    return (
        chain(wh, "video_id")
        .groupBy("channel_name")
        .agg(F.count("video_id").alias("video_count"))
    )


def top_viewed_videos(wh: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos, ties broken by ascending ``video_id``.

    Planned as a top-k: each task keeps its best ``k`` rows and only those
    are merged, so no full sort or shuffle of the table happens.
    """
    return (
        wh["videos"]
        .select("video_id", "video_name", "view_count")
        .orderBy(F.col("view_count").desc_nulls_last(), F.col("video_id").asc_nulls_last())
        .limit(k)
        .select("video_name", "view_count")
    )


def comment_count_by_video(wh: dict[str, DataFrame]) -> DataFrame:
    """Every video with its reported comment counter, largest first."""
    return wh["videos"].select("video_name", "comment_count").orderBy(F.col("comment_count").desc_nulls_last())


def _tied_at_maximum(wh: dict[str, DataFrame], metric: str) -> DataFrame:
    """Chain rows whose ``metric`` equals the maximum of their channel-name group.

    The maximum is a grouped aggregate, combined map-side before the shuffle,
    so a name shared by very many channels never lands whole in one task; the
    rows are then matched to it by an equi-join on ``(channel_name, metric)``.
    Rows with a NULL name or metric never match.
    """
    rows = chain(wh, "video_name", metric).filter(
        F.col("channel_name").isNotNull() & F.col(metric).isNotNull()
    )
    maxima = rows.groupBy("channel_name").agg(F.max(metric).alias(metric))
    return rows.join(maxima, ["channel_name", metric], "left_semi").select("channel_name", "video_name", metric)


def most_liked_per_channel(wh: dict[str, DataFrame]) -> DataFrame:
    """For each channel name, every chain video tied at its highest like counter."""
    return _tied_at_maximum(wh, "like_count").orderBy(F.col("like_count").desc())


def likes_dislikes_by_video(wh: dict[str, DataFrame]) -> DataFrame:
    """Every video with its like and dislike counters, most liked first."""
    return (
        wh["videos"]
        .select("video_name", "like_count", "dislike_count")
        .orderBy(F.col("like_count").desc_nulls_last())
    )


def views_by_channel(wh: dict[str, DataFrame]) -> DataFrame:
    """Every stored channel with its own reported view counter."""
    return wh["channels"].select("channel_name", "channel_views")


def videos_published_in_year(wh: dict[str, DataFrame], year: int = 2022) -> DataFrame:
    """One row per chain video published in ``year``, with its channel name.

    Written as a half-open range on the zoneless timestamp, which the Parquet
    scan can push down, instead of ``year(published_date) = year``.
    """
    lo = F.lit(dt.datetime(year, 1, 1).isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(dt.datetime(year + 1, 1, 1).isoformat(sep=" ")).cast("timestamp_ntz")
    videos = dict(wh)
    videos["videos"] = wh["videos"].filter((F.col("published_date") >= lo) & (F.col("published_date") < hi))
    return chain(videos, "video_name").select("channel_name", "video_name")


def avg_duration_by_channel(wh: dict[str, DataFrame]) -> DataFrame:
    """Mean duration in seconds per channel name, rounded half up to 4 places."""
    return (
        chain(wh, "duration_secs")
        .groupBy("channel_name")
        .agg(F.avg(F.col("duration_secs").cast("decimal(20,0)")).cast("decimal(14,4)").alias("avg_duration_secs"))
    )


def most_commented_per_channel(wh: dict[str, DataFrame]) -> DataFrame:
    """For each channel name, every chain video tied at its highest comment counter."""
    return _tied_at_maximum(wh, "comment_count")


QUESTIONS = {
    "video_channel_names": video_channel_names,
    "video_count_by_channel": video_count_by_channel,
    "top_viewed_videos": top_viewed_videos,
    "comment_count_by_video": comment_count_by_video,
    "most_liked_per_channel": most_liked_per_channel,
    "likes_dislikes_by_video": likes_dislikes_by_video,
    "views_by_channel": views_by_channel,
    "videos_published_in_year": videos_published_in_year,
    "avg_duration_by_channel": avg_duration_by_channel,
    "most_commented_per_channel": most_commented_per_channel,
}


def ask(wh: dict[str, DataFrame], title: str) -> DataFrame:
    """Answer one question chosen by its title (or by its function name)."""
    for name, text in TITLES.items():
        if title in (text, name):
            return QUESTIONS[name](wh)
    raise ValueError(f"unknown question: {title!r}")


# --- further views of the stored warehouse ---------------------------------


def video_count_by_folded_name(wh: dict[str, DataFrame]) -> DataFrame:
    """Chain videos per channel name, with names differing only in case or accents merged.

    Videos are first counted per exact name (combined map-side), so the
    Python folding runs once per distinct name, not once per video.
    """
    def fold_names(names: pd.Series) -> pd.Series:
        # Defined here so that it is shipped to Python workers by value.
        def fold(name: str) -> str:
            decomposed = unicodedata.normalize("NFD", name.casefold())
            stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return unicodedata.normalize("NFD", stripped.casefold())

        return names.map(fold, na_action="ignore")

    per_name = chain(wh, "video_id").groupBy("channel_name").agg(F.count("video_id").alias("n"))
    folded = per_name.withColumn("_folded", F.pandas_udf(fold_names, "string")("channel_name"))
    return folded.groupBy("_folded").agg(
        F.min("channel_name").alias("channel_name"), F.sum("n").cast("bigint").alias("video_count")
    ).select("channel_name", "video_count")


def stored_comments_by_video(wh: dict[str, DataFrame]) -> DataFrame:
    """Each video's reported comment counter beside the comments actually stored."""
    stored = wh["comments"].groupBy("video_id").agg(F.count(F.lit(1)).alias("stored_comments"))
    return wh["videos"].select("video_id", "video_name", "comment_count").join(stored, "video_id", "left").select(
        "video_id",
        "video_name",
        "comment_count",
        F.coalesce("stored_comments", F.lit(0)).cast("bigint").alias("stored_comments"),
    )


def approx_median_duration_by_channel(wh: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate median duration per channel name, from a mergeable quantile sketch.

    The estimate is a real value of the group whose rank is within about
    ``n / accuracy`` of the middle one.
    """
    return (
        chain(wh, "duration_secs")
        .groupBy("channel_name")
        .agg(F.percentile_approx("duration_secs", 0.5, accuracy).cast("bigint").alias("median_secs"))
    )
