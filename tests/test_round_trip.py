"""Records rendered as API responses and harvested again come back unchanged.

Takes one harvest of the lake in a data folder, renders its channels,
playlists, search pages, videos and comment threads as response bodies, runs
the extraction on them, and requires the same records back with nothing
quarantined.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from chanlake import schemas
from chanlake.operators import extract
from chanlake.sources.responses import counted_responses
from chanlake.sources.tables import read_lake_tables

STAMP = "%Y-%m-%dT%H:%M:%SZ"


def unique_records(frame, key, drop=("harvested_at",)):
    """Distinct records of a frame, keeping keys with exactly one distinct record."""
    rows = defaultdict(set)
    for r in frame.collect():
        d = r.asDict()
        for c in drop:
            d.pop(c, None)
        rows[d[key]].add(json.dumps(d, default=str, sort_keys=True))
    return {k: json.loads(next(iter(v))) for k, v in rows.items() if len(v) == 1 and k is not None}


@pytest.mark.parametrize("folder_fixture", ["sf0001", "sf001"])
def test_harvest_round_trip(spark, request, folder_fixture):
    lake = read_lake_tables(spark, request.getfixturevalue(folder_fixture))
    first = lake["channels"].orderBy("harvested_at", "harvest_id").first()
    harvest_id, at = first.harvest_id, first.harvested_at

    def pick(dataset):
        return lake[dataset].filter(lake[dataset].harvest_id == harvest_id)

    channels = unique_records(pick("channels"), "channel_id")
    raw_videos = {r.video_id: r for r in pick("videos").collect()}
    videos = {
        v: rec
        for v, rec in unique_records(pick("videos"), "video_id").items()
        if rec["channel_id"] in channels
        and all(rec[c] >= 0 for c in ("view_count", "like_count", "dislike_count", "favorite_count", "comment_count", "duration_secs"))
        and raw_videos[v].published_date.microsecond == 0
    }
    per_channel = defaultdict(list)
    for v in sorted(videos):
        if len(per_channel[videos[v]["channel_id"]]) < 50:
            per_channel[videos[v]["channel_id"]].append(v)
    kept_videos = {v for vs in per_channel.values() for v in vs}
    raw_comments = {r.comment_id: r for r in pick("comments").collect()}
    comments = {
        c: rec
        for c, rec in unique_records(pick("comments"), "comment_id").items()
        if rec["video_id"] in kept_videos and raw_comments[c].comment_published_date.microsecond == 0
    }
    per_video = defaultdict(list)
    for c in sorted(comments):
        if len(per_video[comments[c]["video_id"]]) < 10:
            per_video[comments[c]["video_id"]].append(c)
    kept_comments = {c for cs in per_video.values() for c in cs}
    assert channels and kept_videos and kept_comments

    landed = []

    def land(resource, request_id, body):
        landed.append((harvest_id, resource, request_id, 0, at, json.dumps(body, ensure_ascii=False)))

    for cid, ch in channels.items():
        item = {
            "id": cid,
            "snippet": {"title": ch["channel_name"], "description": ch["channel_description"]},
            "statistics": {"viewCount": str(ch["channel_views"]), "subscriberCount": str(ch["subscription_count"])},
        }
        if ch["channel_status"] is not None:
            item["status"] = {"privacyStatus": ch["channel_status"]}
        land("channels", cid, {"items": [item]})
        if ch["playlist_id"] == schemas.NO_PLAYLIST:
            land("playlists", cid, {"items": []})
        else:
            land("playlists", cid, {"items": [{"id": ch["playlist_id"], "snippet": {"title": ch["playlist_name"]}}]})
        land("search", cid, {"items": [{"id": {"videoId": v}} for v in per_channel.get(cid, [])]})
    for v in kept_videos:
        rec, raw = videos[v], raw_videos[v]
        land(
            "videos",
            v,
            {
                "items": [
                    {
                        "id": v,
                        "snippet": {
                            "publishedAt": raw.published_date.strftime(STAMP),
                            "title": rec["video_name"],
                            "description": rec["video_description"],
                            "thumbnails": {"default": {"url": rec["thumbnail"]}},
                            "tags": rec["tags"],
                            "localized": {"title": rec["video_name"], "description": rec["video_description"]},
                        },
                        "contentDetails": {"duration": f"PT{rec['duration_secs']}S", "caption": rec["caption_status"]},
                        "statistics": {
                            "viewCount": str(rec["view_count"]),
                            "likeCount": str(rec["like_count"]),
                            "dislikeCount": str(rec["dislike_count"]),
                            "favoriteCount": str(rec["favorite_count"]),
                            "commentCount": str(rec["comment_count"]),
                        },
                    }
                ]
            },
        )
        threads = []
        for c in per_video.get(v, []):
            rec, raw = comments[c], raw_comments[c]
            top = {
                "textDisplay": rec["comment_text"],
                "authorDisplayName": rec["comment_author"],
                "publishedAt": raw.comment_published_date.strftime(STAMP),
            }
            threads.append({"id": c, "snippet": {"videoId": v, "topLevelComment": {"id": c, "snippet": top}}})
        land("commentThreads", v, {"items": threads})

    requests = spark.createDataFrame([(harvest_id, c, at) for c in channels], schemas.REQUESTS)
    responses = spark.createDataFrame(landed, schemas.RESPONSES)
    out = extract.harvest(requests, counted_responses(responses))

    assert out["quarantine"].count() == 0

    def as_records(frame, key):
        return {r[key]: json.loads(json.dumps({k: v for k, v in r.asDict().items() if k not in ("harvested_at",)}, default=str, sort_keys=True)) for r in frame.collect()}

    assert as_records(out["channels"], "channel_id") == channels
    assert as_records(out["videos"], "video_id") == {v: videos[v] for v in kept_videos}
    assert as_records(out["comments"], "comment_id") == {c: comments[c] for c in kept_comments}
