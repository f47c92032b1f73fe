"""Shaping lake records into warehouse rows.

Batch tables keep ``harvest_id`` and ``channel_id`` as helper columns so the
integrity checks can attribute every row to the channel that owns it; the
load drops them before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import schemas

HELPERS = ["harvest_id", "channel_id"]


def to_channels(lake_channels: DataFrame) -> DataFrame:
    """Warehouse channel rows, one per lake record, copies kept."""
    return lake_channels.select(
        "harvest_id",
        "channel_id",
        "channel_name",
        "subscription_count",
        "channel_views",
        "channel_description",
        "channel_status",
    )


def to_playlists(lake_channels: DataFrame) -> DataFrame:
    """One playlist row per lake channel record.

    The no-playlist placeholder gets the channel id appended, so two channels
    without playlists never share a key.
    """
    placeholder = F.col("playlist_id") == F.lit(schemas.NO_PLAYLIST)
    return lake_channels.select(
        "harvest_id",
        F.when(placeholder, F.concat(F.lit(schemas.NO_PLAYLIST + ":"), F.col("channel_id")))
        .otherwise(F.col("playlist_id"))
        .alias("playlist_id"),
        "channel_id",
        "playlist_name",
    )


def to_videos(lake_videos: DataFrame, playlists: DataFrame) -> DataFrame:
    """Warehouse video rows, each given its channel's one playlist of that harvest.

    A video reaches its channel only through that playlist, whether or not it
    belongs to it. Copies on either side multiply; a video whose channel has
    no record in the harvest keeps a NULL playlist.
    """
    pl = playlists.select("harvest_id", "channel_id", "playlist_id")
    return lake_videos.join(pl, HELPERS, "left").select(
        *HELPERS, *[f.name for f in schemas.WH_VIDEOS.fields]
    )


def to_comments(lake_comments: DataFrame) -> DataFrame:
    """Warehouse comment rows, one per lake record, copies kept."""
    return lake_comments.select(*HELPERS, *[f.name for f in schemas.WH_COMMENTS.fields])


def batch_tables(lake: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four batch tables of the given lake datasets."""
    playlists = to_playlists(lake["channels"])
    return {
        "channels": to_channels(lake["channels"]),
        "playlists": playlists,
        "videos": to_videos(lake["videos"], playlists),
        "comments": to_comments(lake["comments"]),
    }
