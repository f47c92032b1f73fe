"""Column normalisation jobs over landed responses.

Each job applies one family of parsers from :mod:`chanlake.functions.parsing`
to every counted response that carries the field, and reports the typed value
next to the reason it was rejected. They are the audit views of the parsing
the harvest does; the harvest itself applies the same expressions inline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.parsing import parse_counter, parse_duration, parse_timestamp
from chanlake.sources.responses import parse_bodies

COUNTERS = [
    ("viewCount", "view_count", True),
    ("likeCount", "like_count", False),
    ("dislikeCount", "dislike_count", False),
    ("favoriteCount", "favorite_count", True),
    ("commentCount", "comment_count", True),
]


def _first_items(responses: DataFrame, resource: str, page0: bool = True) -> DataFrame:
    """Counted copies of ``resource`` with a non-empty items array, and items[0]."""
    parsed = parse_bodies(responses, resource)
    if page0:
        parsed = parsed.filter(F.col("page_no") == 0)
    return parsed.filter(F.size(F.coalesce(F.col("doc.items"), F.array())) > 0).select(
        "harvest_id", "resource", "request_id", "page_no", F.get(F.col("doc.items"), 0).alias("item")
    )


def normalize_counts(responses: DataFrame) -> DataFrame:
    """Counter texts of every landed video response as 64-bit integers."""
    items = _first_items(responses, "videos")
    parsed = [parse_counter(F.col("item.statistics")[raw], raw, req) for raw, _, req in COUNTERS]
    error = F.coalesce(*[e for _, e in parsed])
    return items.select(
        "harvest_id",
        F.col("request_id").alias("video_id"),
        *[F.when(error.isNull(), v).alias(name) for (v, _), (_, name, _) in zip(parsed, COUNTERS)],
        error.alias("error"),
    )


def normalize_timestamps(responses: DataFrame) -> DataFrame:
    """Publish times of videos and comment threads as zoneless timestamps."""
    videos = _first_items(responses, "videos", page0=False).select(
        "harvest_id",
        "resource",
        "request_id",
        "page_no",
        F.lit(1).alias("item_pos"),
        F.col("item.snippet.publishedAt").alias("raw"),
    )
    threads = (
        parse_bodies(responses, "commentThreads")
        .select(
            "harvest_id",
            "resource",
            "request_id",
            "page_no",
            F.posexplode(F.col("doc.items")).alias("_pos", "_it"),
        )
        .select(
            "harvest_id",
            "resource",
            "request_id",
            "page_no",
            (F.col("_pos") + 1).alias("item_pos"),
            F.col("_it.snippet.topLevelComment.snippet.publishedAt").alias("raw"),
        )
    )
    both = videos.unionByName(threads)
    value, error = parse_timestamp(F.col("raw"), "publishedAt")
    return both.select(
        "harvest_id",
        "resource",
        "request_id",
        "page_no",
        F.col("item_pos").cast("int").alias("item_pos"),
        "raw",
        value.alias("value"),
        error.alias("error"),
    )


def normalize_durations(responses: DataFrame) -> DataFrame:
    """Each landed video's ISO-8601 duration as whole seconds."""
    items = _first_items(responses, "videos")
    raw = F.col("item.contentDetails.duration")
    value, error = parse_duration(raw, "duration")
    return items.select(
        "harvest_id",
        F.col("request_id").alias("video_id"),
        raw.alias("raw"),
        value.alias("duration_secs"),
        error.alias("error"),
    )


def fill_optional_fields(responses: DataFrame) -> DataFrame:
    """Optional nested fields: video tags default to ``[]``, channel status to NULL."""
    videos = _first_items(responses, "videos").select(
        "harvest_id",
        "resource",
        "request_id",
        F.coalesce(F.col("item.snippet.tags"), F.array().cast("array<string>")).alias("tags"),
        F.lit(None).cast("string").alias("channel_status"),
        F.lit(None).cast("string").alias("error"),
    )
    status = F.col("item.status")
    channels = _first_items(responses, "channels").select(
        "harvest_id",
        "resource",
        "request_id",
        F.lit(None).cast("array<string>").alias("tags"),
        status["privacyStatus"].alias("channel_status"),
        F.when(status.isNotNull() & status["privacyStatus"].isNull(), F.lit("privacyStatus missing")).alias(
            "error"
        ),
    )
    return videos.unionByName(channels)
