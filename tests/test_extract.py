"""Extraction from landed responses, on small made-up responses.

All ids, names and bodies below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from chanlake import schemas
from chanlake.operators import extract
from chanlake.sources.responses import counted_responses, read_responses

H = "h1"
T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def responses(spark, rows):
    """Landed rows from (resource, request_id, page_no, body[, fetched_at])."""
    out = []
    for r in rows:
        resource, request_id, page, body = r[:4]
        fetched = r[4] if len(r) > 4 else T0
        text = body if isinstance(body, str) else json.dumps(body)
        out.append((H, resource, request_id, page, fetched, text))
    return spark.createDataFrame(out, schemas.RESPONSES)


def requests(spark, *channel_ids):
    return spark.createDataFrame([(H, c, T0) for c in channel_ids], schemas.REQUESTS)


def channel_item(title="Chan", subs="10", views="100", status=None, **extra):
    item = {"id": "x", "snippet": {"title": title, "description": "d"}, "statistics": {"viewCount": views}}
    if subs is not None:
        item["statistics"]["subscriberCount"] = subs
    if status is not None:
        item["status"] = status
    item.update(extra)
    return item


def video_item(**stats):
    base = {"viewCount": "5", "favoriteCount": "0", "commentCount": "1", "likeCount": "2", "dislikeCount": "3"}
    base.update(stats)
    base = {k: v for k, v in base.items() if v is not None}
    return {
        "id": "v",
        "snippet": {
            "publishedAt": "2022-03-13T02:30:00Z",
            "title": "Video",
            "description": "desc",
            "thumbnails": {"default": {"url": "https://img.example/v.jpg"}},
            "tags": ["a", "b"],
            "localized": {"title": "Video", "description": "desc"},
        },
        "contentDetails": {"duration": "PT4M13S", "caption": "false"},
        "statistics": base,
    }


def thread(cid, video="v1", text="hi", author="@someone"):
    return {
        "id": cid,
        "snippet": {
            "videoId": video,
            "topLevelComment": {
                "id": cid,
                "snippet": {"textDisplay": text, "authorDisplayName": author, "publishedAt": "2022-01-01T00:00:00Z"},
            },
        },
    }


def by_channel(df):
    return {r["channel_id"]: r for r in df.collect()}


def test_counted_copy_is_latest_then_greatest(spark):
    later = T0 + dt.timedelta(hours=1)
    landed = responses(
        spark,
        [
            ("channels", "UC1", 0, {"items": []}),
            ("channels", "UC1", 0, {"items": [channel_item()]}, later),
            ("channels", "UC1", 0, {"items": [channel_item(title="Z")]}, later),
            ("videos", "v1", 0, "{not json"),
            ("videos", "v2", 0, ""),
            ("search", "UC1", 0, {"nextPageToken": "t"}),
            ("other", "UC1", 0, {}),
        ],
    )
    rows = {(r.resource, r.request_id): r for r in read_responses(landed).collect()}
    assert len(rows) == 4
    ch = rows[("channels", "UC1")]
    assert ch.copies == 3 and ch.fetched_at == later and ch.item_count == 1 and not ch.malformed
    counted = counted_responses(landed).filter("resource = 'channels'").first()
    assert json.loads(counted.body)["items"][0]["snippet"]["title"] == "Z"
    assert rows[("videos", "v1")].malformed and rows[("videos", "v1")].item_count is None
    assert rows[("videos", "v2")].malformed
    assert rows[("search", "UC1")].item_count is None and rows[("search", "UC1")].next_page_token == "t"


def test_only_one_whole_json_object_is_well_formed(spark):
    # Made-up bodies, most of them damaged on purpose.
    bodies = {"ok": '{"items": []}', "tail": '{"items": []} xyz', "quotes": "{'items': []}", "two": "{}, {}", "typed": '{"items": [], "nextPageToken": {"a": 1}}'}
    rows = read_responses(responses(spark, [("videos", k, 0, b) for k, b in bodies.items()])).collect()
    assert {r.request_id for r in rows if not r.malformed} == {"ok", "typed"}


def test_extract_channels_defaults_and_errors(spark):
    landed = responses(
        spark,
        [
            ("channels", "UC1", 0, {"items": [channel_item()]}),
            ("channels", "UC2", 0, {"items": []}),
            ("channels", "UC3", 0, {"kind": "none"}),
            ("channels", "UC4", 0, {"items": [channel_item(status={"privacyStatus": "public"})]}),
            ("channels", "UC5", 0, {"items": [channel_item(status={})]}),
            ("channels", "UC6", 0, {"items": [channel_item(subs=None)]}),
            ("channels", "UC7", 0, {"items": [channel_item(views="1.5")]}),
            ("channels", "UC8", 0, "{broken"),
        ]
        + [("playlists", f"UC{i}", 0, {"items": [{"id": f"PL{i}", "snippet": {"title": "p"}}]}) for i in range(1, 10)],
    )
    got = by_channel(extract.extract_channels(requests(spark, *[f"UC{i}" for i in range(1, 10)]), counted_responses(landed)))
    one = got["UC1"]
    assert (one.channel_name, one.subscription_count, one.channel_views, one.channel_status, one.playlist_id) == (
        "Chan", 10, 100, None, "PL1"
    ) and one.error is None
    for default in ("UC2", "UC3"):
        row = got[default]
        assert (row.channel_name, row.subscription_count, row.channel_views, row.channel_status) == ("", 0, 0, "")
        assert row.error is None
    assert got["UC4"].channel_status == "public"
    for bad in ("UC5", "UC6", "UC7", "UC8", "UC9"):
        assert got[bad].error and got[bad].channel_name is None and got[bad].playlist_id is None


def test_first_playlist(spark):
    three = {"items": [{"id": f"PL{i}", "snippet": {"title": f"t{i}"}} for i in range(3)]}
    landed = responses(
        spark,
        [
            ("playlists", "UC1", 0, three),
            ("playlists", "UC2", 0, {"items": []}),
            ("playlists", "UC3", 0, {"items": [{"id": "PLx", "snippet": {}}]}),
            ("playlists", "UC1", 1, {"items": [{"id": "PLlater", "snippet": {"title": "x"}}]}),
        ],
    )
    got = by_channel(extract.first_playlist(requests(spark, "UC1", "UC2", "UC3", "UC4"), counted_responses(landed)))
    assert (got["UC1"].playlist_id, got["UC1"].playlist_name) == ("PL0", "t0")
    assert (got["UC2"].playlist_id, got["UC2"].playlist_name) == ("No Playlist Found", "")
    assert got["UC3"].error and got["UC4"].error


def _page(ids, token=None):
    body = {"items": [{"id": {"videoId": v}} for v in ids]}
    if token is not None:
        body["nextPageToken"] = token
    return body


def test_list_video_ids_paging(spark):
    first = [f"a{i:02d}" for i in range(30)]
    second = [f"b{i:02d}" for i in range(30)]
    landed = responses(
        spark,
        [
            ("search", "UC1", 0, _page(first, "t1")),
            ("search", "UC1", 1, _page(second, "t2")),
            ("search", "UC2", 0, _page(["x1", "x2"])),
            ("search", "UC2", 1, _page(["stray"])),
            ("search", "UC3", 0, _page(["d1", "d2"], "t")),
            ("search", "UC3", 1, _page(["d1"], "")),
            ("search", "UC4", 0, _page(["e1"], "t")),
            ("search", "UC4", 2, _page(["e2"])),
            ("search", "UC5", 0, {"nextPageToken": "t"}),
            ("search", "UC6", 0, {"items": [{"id": {}}]}),
            ("search", "UC7", 0, _page([])),
        ],
    )
    reqs = requests(spark, *[f"UC{i}" for i in range(1, 9)])
    rows = extract.list_video_ids(reqs, counted_responses(landed)).collect()
    ids = {}
    errors = {}
    for r in rows:
        if r.error:
            errors[r.channel_id] = r.error
        else:
            ids.setdefault(r.channel_id, []).append((r.position, r.video_id))
    assert [v for _, v in sorted(ids["UC1"])] == (first + second)[:50]
    assert [p for p, _ in sorted(ids["UC1"])] == list(range(1, 51))
    assert [v for _, v in sorted(ids["UC2"])] == ["x1", "x2"]
    assert [v for _, v in sorted(ids["UC3"])] == ["d1", "d2", "d1"]
    assert set(errors) == {"UC4", "UC5", "UC6", "UC8"}
    assert "UC7" not in ids and "UC7" not in errors


def test_list_video_ids_cap(spark):
    landed = responses(spark, [("search", "UC1", 0, _page([f"v{i}" for i in range(20)], "t"))])
    rows = extract.list_video_ids(requests(spark, "UC1"), counted_responses(landed), max_results=8).collect()
    assert sorted(r.position for r in rows) == list(range(1, 9))


def test_extract_videos(spark):
    landed = responses(
        spark,
        [
            ("search", "UC1", 0, _page(["v1", "v2", "v3", "v1", "v4", "v5"])),
            ("videos", "v1", 0, {"items": [video_item(likeCount=None, dislikeCount=None)]}),
            ("videos", "v2", 0, {"items": []}),
            ("videos", "v3", 0, {"items": [video_item(viewCount=None)]}),
            ("videos", "v4", 0, "not json"),
        ],
    )
    counted = counted_responses(landed)
    ids = extract.list_video_ids(requests(spark, "UC1"), counted)
    rows = extract.extract_videos(ids, counted).collect()
    by_pos = {r.position: r for r in rows}
    assert set(by_pos) == {1, 3, 4, 5, 6}
    v1 = by_pos[1]
    assert (v1.like_count, v1.dislike_count, v1.view_count, v1.duration_secs) == (0, 0, 5, 253)
    assert v1.published_date == dt.datetime(2022, 3, 13, 2, 30) and v1.tags == ["a", "b"] and v1.error is None
    assert by_pos[4].video_id == "v1" and by_pos[4].error is None
    for bad in (3, 5, 6):
        assert by_pos[bad].error and by_pos[bad].view_count is None


def test_extract_comments(spark):
    threads = [thread(f"c{i:02d}", video="other") for i in range(12)]
    landed = responses(
        spark,
        [
            ("search", "UC1", 0, _page(["v1", "v2", "v3"])),
            ("commentThreads", "v1", 0, {"items": threads, "nextPageToken": "n"}),
            ("commentThreads", "v1", 1, {"items": [thread("late")]}),
            ("commentThreads", "v2", 0, {"items": []}),
        ],
    )
    counted = counted_responses(landed)
    ids = extract.list_video_ids(requests(spark, "UC1"), counted)
    rows = extract.extract_comments(ids, counted).collect()
    kept = sorted((r.item_pos, r.comment_id, r.video_id) for r in rows if r.error is None)
    assert kept == [(i + 1, f"c{i:02d}", "v1") for i in range(10)]
    errors = [r for r in rows if r.error]
    assert len(errors) == 1 and errors[0].video_id == "v3" and errors[0].item_pos is None


def test_quarantine_takes_children_with_failed_parent(spark):
    landed = responses(
        spark,
        [
            ("channels", "UC1", 0, {"items": [channel_item(subs="x")]}),
            ("playlists", "UC1", 0, {"items": []}),
            ("search", "UC1", 0, _page(["v1"])),
            ("videos", "v1", 0, {"items": [video_item()]}),
            ("commentThreads", "v1", 0, {"items": [thread("c1")]}),
            ("channels", "UC2", 0, {"items": [channel_item()]}),
            ("playlists", "UC2", 0, {"items": []}),
            ("search", "UC2", 0, _page(["v2", "v3"])),
            ("videos", "v2", 0, {"items": [video_item(commentCount="1.0")]}),
            ("commentThreads", "v2", 0, {"items": [thread("c2")]}),
            ("videos", "v3", 0, {"items": []}),
            ("commentThreads", "v3", 0, {"items": [thread("c3")]}),
        ],
    )
    out = extract.harvest(requests(spark, "UC1", "UC2"), counted_responses(landed))
    held = {(r.dataset, r.record_id): r.reason for r in out["quarantine"].collect()}
    assert held[("videos", "v1")] == "parent" and held[("comments", "c1")] == "parent"
    assert held[("channels", "UC1")] and held[("channels", "UC1")] != "parent"
    assert held[("videos", "v2")] != "parent" and held[("comments", "c2")] == "parent"
    assert ("channels", "UC2") not in held
    assert [r.channel_id for r in out["channels"].collect()] == ["UC2"]
    assert out["videos"].count() == 0
    assert [r.comment_id for r in out["comments"].collect()] == ["c3"]


def test_channel_without_playlists_or_unknown_id(spark):
    landed = responses(
        spark,
        [
            ("channels", " UC1", 0, {"items": []}),
            ("playlists", " UC1", 0, {"items": []}),
            ("search", " UC1", 0, _page([])),
        ],
    )
    out = extract.harvest(requests(spark, " UC1", " UC1"), counted_responses(landed))
    rows = out["channels"].collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.channel_name, r.playlist_id, r.playlist_name, r.subscription_count) == ("", "No Playlist Found", "", 0)


def test_quarantine_reasons_count_every_record(spark):
    landed = responses(
        spark,
        [
            ("channels", "UC1", 0, {"items": [channel_item(subs="x")]}),
            ("playlists", "UC1", 0, {"items": []}),
            ("search", "UC1", 0, _page(["v1", "v2"])),
            ("videos", "v1", 0, {"items": [video_item()]}),
            ("commentThreads", "v1", 0, {"items": [thread("c1"), thread("c2")]}),
        ],
    )
    quarantine = extract.harvest(requests(spark, "UC1", "UC2"), counted_responses(landed))["quarantine"]
    reasons = extract.quarantine_reasons(quarantine).collect()
    assert sum(r.records for r in reasons) == quarantine.count()
    by_key = {(r.dataset, r.reason): r.records for r in reasons}
    assert by_key[("comments", "parent")] == 2 and by_key[("videos", "parent")] == 1
    # v2 has no landed response: its error row is quarantined with its own reason.
    assert sum(n for (d, reason), n in by_key.items() if d == "videos" and reason != "parent") == 1


def test_scan_landed_json_lines(spark, scratch):
    from chanlake.sources.responses import scan_responses

    # Made-up landed responses, written as JSON Lines the way a fetcher would land them.
    landed = responses(spark, [("channels", "UC1", 0, {"items": []}), ("search", "UC1", 0, _page(["v1"]))])
    landed.write.json(f"{scratch}/landed")
    back = scan_responses(spark, f"{scratch}/landed", "json")
    assert back.schema == schemas.RESPONSES
    assert sorted(r.resource for r in back.collect()) == ["channels", "search"]
