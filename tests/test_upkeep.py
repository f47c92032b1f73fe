"""Upkeep jobs: late channels, open calls, refresh and purge, each stopped and run again."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from chanlake import schemas
from chanlake.plans import upkeep

START = dt.datetime(2026, 1, 1)
VIDEO = {
    "snippet": {"title": "v", "localized": {"description": ""}, "publishedAt": "2025-01-01T00:00:00Z", "thumbnails": {"default": {"url": "u"}}},
    "contentDetails": {"duration": "PT5S", "caption": "false"},
    "statistics": {"viewCount": "7", "favoriteCount": "0", "commentCount": "0"},
}
CHANNEL = {"snippet": {"title": "c", "description": "d"}, "statistics": {"viewCount": "1", "subscriberCount": "1"}}


def answers(channel, *videos, hours=0):
    """Made-up responses that complete a channel: two search pages, no playlists, no comments."""
    pages = [("search", channel, 0, {"items": [{"id": {"videoId": v}} for v in videos[:1]], "nextPageToken": "more"})]
    pages += [("search", channel, 1, {"items": [{"id": {"videoId": v}} for v in videos[1:]]})]
    pages += [("channels", channel, 0, {"items": [CHANNEL]}), ("playlists", channel, 0, {"items": []})]
    pages += [(kind, v, 0, {"items": items}) for v in videos for kind, items in (("videos", [VIDEO]), ("commentThreads", []))]
    return [("h", kind, id_, page, START + dt.timedelta(hours=hours), json.dumps(body)) for kind, id_, page, body in pages]


def frames(spark, channels, responses):
    return spark.createDataFrame([("h", c, START) for c in channels], schemas.REQUESTS), spark.createDataFrame(responses, schemas.RESPONSES)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_open_calls_follow_the_search_pages(spark):
    landed = answers("UC1", "v1", "v2")
    plan = lambda responses: rows(upkeep.plan_api_calls(spark, *frames(spark, ["UC1"], responses)))
    assert plan(landed) == []
    assert plan([r for r in landed if r[1:4] != ("search", "UC1", 1)]) == [("h", "search", "UC1", 1, "more", False)]
    cut = [(*r[:5], "{") if r[1:3] == ("videos", "v2") else r for r in landed if r[1] != "playlists"]
    assert plan(cut) == [("h", "playlists", "UC1", 0, None, False), ("h", "videos", "v2", 0, None, True)]
