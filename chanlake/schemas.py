"""Declared schemas for every layer: landed responses, lake and warehouse.

Nothing is inferred at run time. JSON bodies are parsed with one declared
schema per resource kind, and counters are declared as strings because the
API sends them as quoted numbers (a quoted number read as BIGINT would turn
into NULL instead of being validated).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- inputs -----------------------------------------------------------------

REQUESTS = struct(("harvest_id", S), ("channel_id", S), ("requested_at", TS))

RESPONSES = struct(
    ("harvest_id", S),
    ("resource", S),
    ("request_id", S),
    ("page_no", I),
    ("fetched_at", TS),
    ("body", S),
)

# The five resource kinds a harvest fetches.
RESOURCES = ("channels", "playlists", "search", "videos", "commentThreads")

CHANNELS_BODY = struct(
    (
        "items",
        T.ArrayType(
            struct(
                ("id", S),
                ("snippet", struct(("title", S), ("description", S), ("publishedAt", S))),
                (
                    "statistics",
                    struct(("viewCount", S), ("subscriberCount", S), ("videoCount", S)),
                ),
                ("status", struct(("privacyStatus", S))),
            )
        ),
    ),
    ("nextPageToken", S),
)

PLAYLISTS_BODY = struct(
    ("items", T.ArrayType(struct(("id", S), ("snippet", struct(("title", S), ("channelId", S)))))),
    ("nextPageToken", S),
)

SEARCH_BODY = struct(
    ("items", T.ArrayType(struct(("id", struct(("videoId", S)))))),
    ("nextPageToken", S),
)

VIDEOS_BODY = struct(
    (
        "items",
        T.ArrayType(
            struct(
                ("id", S),
                (
                    "snippet",
                    struct(
                        ("publishedAt", S),
                        ("channelId", S),
                        ("title", S),
                        ("description", S),
                        ("thumbnails", struct(("default", struct(("url", S))))),
                        ("tags", T.ArrayType(S)),
                        ("localized", struct(("title", S), ("description", S))),
                    ),
                ),
                ("contentDetails", struct(("duration", S), ("caption", S))),
                (
                    "statistics",
                    struct(
                        ("viewCount", S),
                        ("likeCount", S),
                        ("dislikeCount", S),
                        ("favoriteCount", S),
                        ("commentCount", S),
                    ),
                ),
            )
        ),
    ),
    ("nextPageToken", S),
)

COMMENT_THREADS_BODY = struct(
    (
        "items",
        T.ArrayType(
            struct(
                ("id", S),
                (
                    "snippet",
                    struct(
                        ("videoId", S),
                        (
                            "topLevelComment",
                            struct(
                                ("id", S),
                                (
                                    "snippet",
                                    struct(
                                        ("textDisplay", S),
                                        ("authorDisplayName", S),
                                        ("publishedAt", S),
                                        ("likeCount", S),
                                    ),
                                ),
                            ),
                        ),
                        ("totalReplyCount", S),
                    ),
                ),
            )
        ),
    ),
    ("nextPageToken", S),
)

BODY_SCHEMAS = {
    "channels": CHANNELS_BODY,
    "playlists": PLAYLISTS_BODY,
    "search": SEARCH_BODY,
    "videos": VIDEOS_BODY,
    "commentThreads": COMMENT_THREADS_BODY,
}

# --- lake -------------------------------------------------------------------

LAKE_CHANNELS = struct(
    ("channel_id", S),
    ("channel_name", S),
    ("subscription_count", L),
    ("channel_views", L),
    ("channel_description", S),
    ("channel_status", S),
    ("playlist_id", S),
    ("playlist_name", S),
    ("harvest_id", S),
    ("harvested_at", TS),
)

LAKE_VIDEOS = struct(
    ("video_id", S),
    ("channel_id", S),
    ("video_name", S),
    ("video_description", S),
    ("tags", T.ArrayType(S)),
    ("published_date", NTZ),
    ("view_count", L),
    ("like_count", L),
    ("dislike_count", L),
    ("favorite_count", L),
    ("comment_count", L),
    ("duration_secs", L),
    ("thumbnail", S),
    ("caption_status", S),
    ("harvest_id", S),
)

LAKE_COMMENTS = struct(
    ("comment_id", S),
    ("video_id", S),
    ("channel_id", S),
    ("comment_text", S),
    ("comment_author", S),
    ("comment_published_date", NTZ),
    ("harvest_id", S),
)

LAKE = {"channels": LAKE_CHANNELS, "videos": LAKE_VIDEOS, "comments": LAKE_COMMENTS}

# --- warehouse --------------------------------------------------------------

WH_CHANNELS = struct(
    ("channel_id", S),
    ("channel_name", S),
    ("subscription_count", L),
    ("channel_views", L),
    ("channel_description", S),
    ("channel_status", S),
)

WH_PLAYLISTS = struct(("playlist_id", S), ("channel_id", S), ("playlist_name", S))

WH_VIDEOS = struct(
    ("video_id", S),
    ("playlist_id", S),
    ("video_name", S),
    ("video_description", S),
    ("published_date", NTZ),
    ("view_count", L),
    ("like_count", L),
    ("dislike_count", L),
    ("favorite_count", L),
    ("comment_count", L),
    ("duration_secs", L),
    ("thumbnail", S),
    ("caption_status", S),
)

WH_COMMENTS = struct(
    ("comment_id", S),
    ("video_id", S),
    ("comment_text", S),
    ("comment_author", S),
    ("comment_published_date", NTZ),
)

# Parents come first: this is the order tables are created and written in.
WAREHOUSE = {
    "channels": WH_CHANNELS,
    "playlists": WH_PLAYLISTS,
    "videos": WH_VIDEOS,
    "comments": WH_COMMENTS,
}

# Primary key, then (foreign key, parent table) of each warehouse table.
PRIMARY_KEY = {
    "channels": "channel_id",
    "playlists": "playlist_id",
    "videos": "video_id",
    "comments": "comment_id",
}
FOREIGN_KEY = {
    "playlists": ("channel_id", "channels"),
    "videos": ("playlist_id", "playlists"),
    "comments": ("video_id", "videos"),
}

# Declared column sizes of the original relational tables.
# VARCHAR(255) columns, checked in Unicode code points.
SHORT_TEXT = {
    "channels": ["channel_id", "channel_name", "channel_status"],
    "playlists": ["playlist_id", "channel_id", "playlist_name"],
    "videos": ["video_id", "playlist_id", "video_name", "thumbnail", "caption_status"],
    "comments": ["comment_id", "video_id", "comment_author"],
}
# TEXT columns, checked in UTF-8 bytes.
LONG_TEXT = {
    "channels": ["channel_description"],
    "playlists": [],
    "videos": ["video_description"],
    "comments": ["comment_text"],
}
# INT columns of the original DDL (stored here as 64-bit).
INT32_COUNTERS = {
    "channels": ["subscription_count", "channel_views"],
    "playlists": [],
    "videos": [
        "view_count",
        "like_count",
        "dislike_count",
        "favorite_count",
        "comment_count",
        "duration_secs",
    ],
    "comments": [],
}
SHORT_TEXT_MAX_CHARS = 255
LONG_TEXT_MAX_BYTES = 65535
INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Placeholder the channel extraction uses when a channel has no playlist.
NO_PLAYLIST = "No Playlist Found"
