"""Extraction: landed responses to typed channel, video and comment records.

Every function here takes the *counted* responses (one row per response key,
see :func:`chanlake.sources.responses.counted_responses`) and is keyed by
``harvest_id`` as well as the entity id, so any number of harvests and
channels are processed in one job. Bodies are parsed once per response, on
the response side of each join, so a video listed twice is parsed once.

Every output carries a nullable ``error``: the first missing or malformed
required field. A request that has no landed response stands for a failed
call and gives an error row; a response with no items does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.functions.parsing import (
    first_error,
    parse_counter,
    parse_duration,
    parse_timestamp,
    required_text,
)
from chanlake.sources.responses import KEY as RESPONSE_KEY
from chanlake.sources.responses import is_malformed, parse_bodies

REQUEST_KEY = ["harvest_id", "channel_id"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """The distinct ``(harvest_id, channel_id)`` pairs asked for."""
    return requests.select(*REQUEST_KEY).distinct()


def _item_count(items: Column) -> Column:
    # Independent of spark.sql.legacy.sizeOfNull: NULL for a NULL array.
    return F.when(items.isNotNull(), F.size(items))


def _page0(responses: DataFrame, resource: str, id_name: str) -> DataFrame:
    """Page 0 of one resource kind, parsed, keyed by harvest and request id."""
    return (
        parse_bodies(responses, resource)
        .filter(F.col("page_no") == 0)
        .select(
            "harvest_id",
            F.col("request_id").alias(id_name),
            F.lit(True).alias("_found"),
            "malformed",
            "doc",
        )
    )


def _response_error(resource: str) -> Column:
    return F.when(F.col("_found").isNull(), F.lit(f"{resource} response missing")).when(
        F.col("malformed"), F.lit(f"{resource} response malformed")
    )


def first_playlist(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each requested channel's first playlist, or the no-playlist placeholder."""
    page = _page0(responses, "playlists", "channel_id").select(
        *REQUEST_KEY,
        "_found",
        "malformed",
        _item_count(F.col("doc.items")).alias("_n"),
        F.get(F.col("doc.items"), 0).alias("_item"),
    )
    joined = distinct_requests(requests).join(page, REQUEST_KEY, "left")
    has_item = F.coalesce(F.col("_n") > 0, F.lit(False))
    error = F.coalesce(
        _response_error("playlists"),
        F.when(has_item, first_error(
            required_text(F.col("_item.id"), "playlist id"),
            required_text(F.col("_item.snippet.title"), "playlist title"),
        )),
    )
    ok = error.isNull()
    return joined.select(
        *REQUEST_KEY,
        F.when(ok, F.when(has_item, F.col("_item.id")).otherwise(F.lit(schemas.NO_PLAYLIST))).alias(
            "playlist_id"
        ),
        F.when(ok, F.when(has_item, F.col("_item.snippet.title")).otherwise(F.lit(""))).alias(
            "playlist_name"
        ),
        error.alias("error"),
    )


def extract_channels(
    requests: DataFrame, responses: DataFrame, playlists: DataFrame | None = None
) -> DataFrame:
    """One channel record per requested channel, with its first playlist.

    A channel response without items gives the default record: name,
    description and status ``''`` and counters 0. An item without ``status``
    gives status NULL.
    """
    if playlists is None:
        playlists = first_playlist(requests, responses)
    page = _page0(responses, "channels", "channel_id").select(
        *REQUEST_KEY,
        "_found",
        "malformed",
        _item_count(F.col("doc.items")).alias("_n"),
        F.get(F.col("doc.items"), 0).alias("_item"),
    )
    item = F.col("_item")
    subs, subs_error = parse_counter(item["statistics"]["subscriberCount"], "subscriberCount", True)
    views, views_error = parse_counter(item["statistics"]["viewCount"], "viewCount", True)
    status = item["status"]
    status_error = F.when(
        status.isNotNull() & status["privacyStatus"].isNull(), F.lit("privacyStatus missing")
    )
    has_item = F.coalesce(F.col("_n") > 0, F.lit(False))
    own_error = F.coalesce(
        _response_error("channels"),
        F.when(
            has_item,
            first_error(
                required_text(item["snippet"]["title"], "title"),
                required_text(item["snippet"]["description"], "description"),
                subs_error,
                views_error,
                status_error,
            ),
        ),
    )
    pl = playlists.select(
        *REQUEST_KEY,
        "playlist_id",
        "playlist_name",
        F.col("error").alias("_playlist_error"),
    )
    joined = distinct_requests(requests).join(page, REQUEST_KEY, "left").join(pl, REQUEST_KEY, "left")
    error = F.coalesce(own_error, F.col("_playlist_error"))
    ok = error.isNull()

    def value(col: Column, default: Column) -> Column:
        return F.when(ok, F.when(has_item, col).otherwise(default))

    return joined.select(
        *REQUEST_KEY,
        value(item["snippet"]["title"], F.lit("")).alias("channel_name"),
        value(subs, F.lit(0).cast("bigint")).alias("subscription_count"),
        value(views, F.lit(0).cast("bigint")).alias("channel_views"),
        value(item["snippet"]["description"], F.lit("")).alias("channel_description"),
        value(status["privacyStatus"], F.lit("")).alias("channel_status"),
        F.when(ok, F.col("playlist_id")).alias("playlist_id"),
        F.when(ok, F.col("playlist_name")).alias("playlist_name"),
        error.alias("error"),
    )


def list_video_ids(requests: DataFrame, responses: DataFrame, max_results: int = 50) -> DataFrame:
    """The first ``max_results`` video ids of each requested channel's search pages.

    Pages are read in ``page_no`` order from 0 and concatenated in item order.
    Reading stops after the first page without a next-page token, or once
    ``max_results`` ids are held; later pages are ignored. Duplicated ids stay.
    A channel whose needed pages are missing or unreadable gives a single row
    with a NULL position and an error instead.
    """
    return listed_videos(search_pages(requests, responses, max_results), max_results)


def search_pages(requests: DataFrame, responses: DataFrame, max_results: int = 50) -> DataFrame:
    """Each requested channel's search pages, and at which page its listing fails.

    ``ordinal`` counts pages from 1 (NULL without any), ``before`` the ids on the
    pages before and ``needed`` tells whether the listing reads the page. On every
    row, ``failed_page`` and ``error`` say where and why the listing stops short.
    """
    pages = parse_bodies(responses, "search").select(
        "harvest_id",
        F.col("request_id").alias("channel_id"),
        "page_no",
        "malformed",
        F.col("doc.items").alias("items"),
        F.col("doc.nextPageToken").alias("token"),
    )
    joined = distinct_requests(requests).join(pages, REQUEST_KEY, "left")

    by_page = Window.partitionBy(*REQUEST_KEY).orderBy("page_no")
    running = by_page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_page.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    n = F.coalesce(_item_count(F.col("items")), F.lit(0))
    rn = F.row_number().over(by_page)
    cum = F.sum(n).over(running)
    is_last = F.col("token").isNull() | (F.col("token") == "")
    stop_here = is_last | (cum >= max_results)
    bad_item = F.exists(F.col("items"), lambda it: it["id"]["videoId"].isNull())
    page_error = (
        F.when(F.col("page_no") != rn - 1, F.concat(F.lit("search page "), (rn - 1).cast("string"), F.lit(" missing")))
        .when(F.col("malformed"), F.lit("search page malformed"))
        .when(F.col("items").isNull(), F.lit("search page without items"))
        .when(bad_item, F.lit("search item without videoId"))
    )
    staged = joined.filter(F.col("page_no").isNotNull()).select(
        *REQUEST_KEY,
        "page_no",
        "token",
        "items",
        rn.alias("_rn"),
        (cum - n).alias("_before"),
        F.when(stop_here, rn).alias("_stop_candidate"),
        page_error.alias("_page_error"),
    )
    staged = staged.select(
        "*",
        F.min("_stop_candidate").over(whole).alias("_stop_rn"),
    )
    needed = F.col("_stop_rn").isNull() | (F.col("_rn") <= F.col("_stop_rn"))
    failure = F.when(needed & F.col("_page_error").isNotNull(), F.struct((F.col("_rn") - 1).alias("page"), F.col("_page_error").alias("error")))
    no_end = F.struct(F.max("_rn").over(whole).alias("page"), F.lit("search pages end before the last page").alias("error"))
    no_page = F.struct(F.lit(0).alias("page"), F.lit("search response missing").alias("error"))
    staged = staged.select(
        *REQUEST_KEY,
        F.col("_rn").alias("ordinal"),
        "token",
        "items",
        F.col("_before").alias("before"),
        needed.alias("needed"),
        F.coalesce(F.first(failure, ignorenulls=True).over(whole), F.when(F.col("_stop_rn").isNull(), no_end)).alias("_failure"),
    )
    missing = joined.filter(F.col("page_no").isNull()).select(*REQUEST_KEY, no_page.alias("_failure"))
    return staged.unionByName(missing, allowMissingColumns=True).select(
        "*", F.col("_failure.page").alias("failed_page"), F.col("_failure.error").alias("error")
    ).drop("_failure")


def listed_videos(pages: DataFrame, max_results: int = 50) -> DataFrame:
    """The video ids of ``search_pages``, or one row with the error of a listing that fails."""
    failed = pages.filter(F.col("error").isNotNull() & (F.coalesce("ordinal", F.lit(1)) == 1)).select(
        *REQUEST_KEY,
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("video_id"),
        "error",
    )
    ids = (
        pages.filter(F.col("error").isNull() & F.col("needed"))
        .select(*REQUEST_KEY, "before", F.posexplode("items").alias("_pos", "_it"))
        .select(
            *REQUEST_KEY,
            (F.col("before") + F.col("_pos") + 1).cast("int").alias("position"),
            F.col("_it.id.videoId").alias("video_id"),
            F.lit(None).cast("string").alias("error"),
        )
        .filter(F.col("position") <= max_results)
    )
    return ids.unionByName(failed)


def open_calls(requests: DataFrame, responses: DataFrame, pages: DataFrame, max_results: int = 50) -> DataFrame:
    """The API calls still to be made, or made again, to complete the requested harvests.

    ``pages`` are the ``search_pages`` of the same requests and responses. A call
    is open while no response has landed for it or the counted copy is
    malformed. Of a channel's search pages only the one at which its listing fails
    is open, with the token that the page before gave; what lies behind it, the
    channel's videos included, is not known yet.
    """
    at_once = F.explode(F.array(F.lit("channels"), F.lit("playlists"))).alias("resource")
    per_video = F.explode(F.array(F.lit("videos"), F.lit("commentThreads"))).alias("resource")
    first_page = [F.lit(0).alias("page_no"), F.lit(None).cast("string").alias("page_token")]
    channels = distinct_requests(requests).select("harvest_id", at_once, F.col("channel_id").alias("request_id"), *first_page)
    videos = listed_videos(pages, max_results).filter("error is null").select("harvest_id", "video_id").distinct()
    videos = videos.select("harvest_id", per_video, F.col("video_id").alias("request_id"), *first_page)
    searches = (
        pages.filter(F.col("error").isNotNull())
        .groupBy("harvest_id", F.lit("search").alias("resource"), F.col("channel_id").alias("request_id"), F.col("failed_page").alias("page_no"))
        .agg(F.max(F.when(F.col("ordinal") == F.col("failed_page"), F.col("token"))).alias("page_token"))
    )
    landed = responses.select(*RESPONSE_KEY, is_malformed(F.col("body")).alias("malformed"))
    calls = channels.unionByName(videos).unionByName(searches).join(landed, RESPONSE_KEY, "left")
    still_open = (F.col("resource") == "search") | F.coalesce("malformed", F.lit(True))
    return calls.filter(still_open).select(*RESPONSE_KEY, "page_token", F.col("malformed").isNotNull().alias("landed"))


def _video_fields(item: Column) -> tuple[list[Column], Column]:
    """Typed video columns of one response item and the first error among them."""
    snippet, stats, details = item["snippet"], item["statistics"], item["contentDetails"]
    published, published_error = parse_timestamp(snippet["publishedAt"], "publishedAt")
    views, views_error = parse_counter(stats["viewCount"], "viewCount", True)
    likes, likes_error = parse_counter(stats["likeCount"], "likeCount", False)
    dislikes, dislikes_error = parse_counter(stats["dislikeCount"], "dislikeCount", False)
    favorites, favorites_error = parse_counter(stats["favoriteCount"], "favoriteCount", True)
    comments, comments_error = parse_counter(stats["commentCount"], "commentCount", True)
    duration, duration_error = parse_duration(details["duration"], "duration")
    error = first_error(
        required_text(snippet["title"], "title"),
        required_text(snippet["localized"]["description"], "localized description"),
        published_error,
        views_error,
        likes_error,
        dislikes_error,
        favorites_error,
        comments_error,
        duration_error,
        required_text(snippet["thumbnails"]["default"]["url"], "thumbnail"),
        required_text(details["caption"], "caption"),
    )
    values = [
        snippet["title"].alias("video_name"),
        snippet["localized"]["description"].alias("video_description"),
        F.coalesce(snippet["tags"], F.array().cast("array<string>")).alias("tags"),
        published.alias("published_date"),
        views.alias("view_count"),
        likes.alias("like_count"),
        dislikes.alias("dislike_count"),
        favorites.alias("favorite_count"),
        comments.alias("comment_count"),
        duration.alias("duration_secs"),
        snippet["thumbnails"]["default"]["url"].alias("thumbnail"),
        details["caption"].alias("caption_status"),
    ]
    return values, error


VIDEO_VALUES = [
    "video_name",
    "video_description",
    "tags",
    "published_date",
    "view_count",
    "like_count",
    "dislike_count",
    "favorite_count",
    "comment_count",
    "duration_secs",
    "thumbnail",
    "caption_status",
]


def extract_videos(video_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """One typed record per listed video id, from the first item of its response.

    A response without items gives no row and no error (a removed video).
    An id listed twice gives two rows.
    """
    page = _page0(responses, "videos", "video_id")
    values, item_error = _video_fields(F.get(F.col("doc.items"), 0))
    typed = page.select(
        "harvest_id",
        "video_id",
        "_found",
        "malformed",
        _item_count(F.col("doc.items")).alias("_n"),
        *values,
        item_error.alias("_item_error"),
    )
    listed = video_ids.filter(F.col("error").isNull()).select(
        "harvest_id", "channel_id", "position", "video_id"
    )
    joined = listed.join(typed, ["harvest_id", "video_id"], "left")
    empty = F.col("_found").isNotNull() & ~F.col("malformed") & F.coalesce(F.col("_n") == 0, F.lit(True))
    error = F.coalesce(_response_error("videos"), F.col("_item_error"))
    ok = error.isNull()
    return joined.filter(~empty).select(
        "harvest_id",
        "channel_id",
        "position",
        "video_id",
        *[F.when(ok, F.col(c)).alias(c) for c in VIDEO_VALUES],
        error.alias("error"),
    )


def extract_comments(video_ids: DataFrame, responses: DataFrame, max_results: int = 10) -> DataFrame:
    """Top-level comments from the first comment page of each listed video.

    At most ``max_results`` threads per video, in array order; later pages
    are ignored. It is driven by the listed ids, so it includes videos whose
    own response had no items. The listed id is used even when a thread names
    another video.
    """
    page = _page0(responses, "commentThreads", "video_id").select(
        "harvest_id",
        "video_id",
        "_found",
        "malformed",
        F.slice(F.col("doc.items"), 1, max_results).alias("_items"),
    )
    listed = video_ids.filter(F.col("error").isNull()).select(
        "harvest_id", "channel_id", "position", "video_id"
    )
    joined = listed.join(page, ["harvest_id", "video_id"], "left")
    response_error = _response_error("commentThreads")
    failed = joined.filter(response_error.isNotNull()).select(
        "harvest_id",
        "channel_id",
        "position",
        F.lit(None).cast("int").alias("item_pos"),
        F.lit(None).cast("string").alias("comment_id"),
        "video_id",
        F.lit(None).cast("string").alias("comment_text"),
        F.lit(None).cast("string").alias("comment_author"),
        F.lit(None).cast("timestamp_ntz").alias("comment_published_date"),
        response_error.alias("error"),
    )
    items = joined.filter(response_error.isNull()).select(
        "harvest_id", "channel_id", "position", "video_id", F.posexplode("_items").alias("_pos", "_it")
    )
    top = F.col("_it.snippet.topLevelComment.snippet")
    published, published_error = parse_timestamp(top["publishedAt"], "publishedAt")
    error = first_error(
        required_text(F.col("_it.id"), "comment id"),
        required_text(top["textDisplay"], "textDisplay"),
        required_text(top["authorDisplayName"], "authorDisplayName"),
        published_error,
    )
    ok = error.isNull()
    rows = items.select(
        "harvest_id",
        "channel_id",
        "position",
        (F.col("_pos") + 1).cast("int").alias("item_pos"),
        F.col("_it.id").alias("comment_id"),
        "video_id",
        F.when(ok, top["textDisplay"]).alias("comment_text"),
        F.when(ok, top["authorDisplayName"]).alias("comment_author"),
        F.when(ok, published).alias("comment_published_date"),
        error.alias("error"),
    )
    return rows.unionByName(failed)


def harvest_quarantine(
    channels: DataFrame, video_ids: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Every harvested record set aside, with its reason.

    A channel whose record or video list failed is set aside with all its
    videos and comments; a failed video with its comments. Records dropped
    only because a parent failed get the reason ``parent``.
    """
    failed_channels = (
        channels.filter(F.col("error").isNotNull())
        .select(*REQUEST_KEY, F.col("error").alias("_channel_error"))
        .join(
            video_ids.filter(F.col("error").isNotNull()).select(
                *REQUEST_KEY, F.col("error").alias("_list_error")
            ),
            REQUEST_KEY,
            "full",
        )
        .select(
            *REQUEST_KEY,
            F.coalesce("_channel_error", "_list_error").alias("_parent_error"),
        )
    )
    flagged_videos = videos.join(failed_channels, REQUEST_KEY, "left").select(
        "harvest_id",
        "channel_id",
        "position",
        "video_id",
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("_parent_error").isNotNull(), F.lit("parent"))
        .alias("reason"),
    )
    failed_videos = flagged_videos.filter(F.col("reason").isNotNull()).select(
        "harvest_id", "channel_id", "position", F.lit(True).alias("_video_failed")
    )
    flagged_comments = (
        comments.join(failed_channels, REQUEST_KEY, "left")
        .join(failed_videos, ["harvest_id", "channel_id", "position"], "left")
        .select(
            "harvest_id",
            "channel_id",
            F.col("comment_id").alias("record_id"),
            F.when(F.col("error").isNotNull(), F.col("error"))
            .when(F.col("_parent_error").isNotNull() | F.col("_video_failed").isNotNull(), F.lit("parent"))
            .alias("reason"),
        )
    )
    return (
        failed_channels.select(
            *REQUEST_KEY,
            F.lit("channels").alias("dataset"),
            F.col("channel_id").alias("record_id"),
            F.col("_parent_error").alias("reason"),
        )
        .unionByName(
            flagged_videos.filter(F.col("reason").isNotNull()).select(
                *REQUEST_KEY,
                F.lit("videos").alias("dataset"),
                F.col("video_id").alias("record_id"),
                "reason",
            )
        )
        .unionByName(
            flagged_comments.filter(F.col("reason").isNotNull()).select(
                *REQUEST_KEY, F.lit("comments").alias("dataset"), "record_id", "reason"
            )
        )
    )


def harvest(
    requests: DataFrame,
    responses: DataFrame,
    max_videos: int = 50,
    max_comments: int = 10,
) -> dict[str, DataFrame]:
    """Compose the extraction for a table of requested channels.

    Returns the kept lake records (``channels``, ``videos``, ``comments``),
    the ``quarantine`` and the intermediate extractions. Kept records are
    exactly those not in the quarantine.
    """
    video_ids = list_video_ids(requests, responses, max_videos)
    stages = {
        "channel_records": extract_channels(requests, responses),
        "video_ids": video_ids,
        "video_records": extract_videos(video_ids, responses),
        "comment_records": extract_comments(video_ids, responses, max_comments),
    }
    return kept_records(requests, stages)


def kept_records(requests: DataFrame, stages: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Kept lake records and the quarantine, from the four extraction stages."""
    channels = stages["channel_records"]
    video_ids = stages["video_ids"]
    videos = stages["video_records"]
    comments = stages["comment_records"]
    quarantine = harvest_quarantine(channels, video_ids, videos, comments)

    harvested_at = requests.groupBy("harvest_id").agg(F.min("requested_at").alias("harvested_at"))
    failed_channels = quarantine.filter(F.col("dataset") == "channels").select(*REQUEST_KEY)
    failed_videos = (
        videos.filter(F.col("error").isNotNull())
        .select("harvest_id", "channel_id", "position")
        .distinct()
    )
    kept_channels = (
        channels.filter(F.col("error").isNull())
        .join(failed_channels, REQUEST_KEY, "left_anti")
        .join(harvested_at, "harvest_id", "left")
        .select(*[f.name for f in schemas.LAKE_CHANNELS.fields])
    )
    kept_videos = (
        videos.filter(F.col("error").isNull())
        .join(failed_channels, REQUEST_KEY, "left_anti")
        .select(*[f.name for f in schemas.LAKE_VIDEOS.fields])
    )
    kept_comments = (
        comments.filter(F.col("error").isNull())
        .join(failed_channels, REQUEST_KEY, "left_anti")
        .join(failed_videos, ["harvest_id", "channel_id", "position"], "left_anti")
        .select(*[f.name for f in schemas.LAKE_COMMENTS.fields])
    )
    return {
        "channels": kept_channels,
        "videos": kept_videos,
        "comments": kept_comments,
        "quarantine": quarantine,
        **stages,
    }


def harvest_summary(kept: dict[str, DataFrame], quarantine: DataFrame) -> DataFrame:
    """Per harvest, channel and dataset: records appended and quarantined."""
    counts = None
    for dataset in ("channels", "videos", "comments"):
        part = kept[dataset].groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("appended"))
        part = part.select(*REQUEST_KEY, F.lit(dataset).alias("dataset"), "appended")
        counts = part if counts is None else counts.unionByName(part)
    held = quarantine.groupBy(*REQUEST_KEY, "dataset").agg(F.count(F.lit(1)).alias("quarantined"))
    return counts.join(held, [*REQUEST_KEY, "dataset"], "full").select(
        *REQUEST_KEY,
        "dataset",
        F.coalesce("appended", F.lit(0)).cast("bigint").alias("appended"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
    )


def quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Quarantined records per harvest, dataset and reason: what a harvest set aside."""
    return quarantine.groupBy("harvest_id", "dataset", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("channel_id").alias("channels"),
    )
