"""The import of document collections on hand-written exports."""

from __future__ import annotations

import datetime as dt
import json
import os

from chanlake.plans.document_collections import import_collections
from chanlake.sources.lake import read_lake


def oid(second: int, n: int) -> dict:
    return {"$oid": f"{second:08x}{n:016x}"}


def test_documents_follow_the_channel_inserted_before_them(spark, scratch):
    # Made up for the test: one channel visited twice, another without videos, and a video older than all visits.
    start = 1_700_000_000
    channels = [{"_id": oid(start + s, 0), "Channel_Id": c, "Channel_Name": "Ä \"x\"", "Channel_Views": v} for s, c, v in ((0, "a", 7), (10, "b", {"$numberLong": "9000000000"}), (20, "a", None))]
    videos = [{"_id": oid(start + s, 1), "Video_Id": v, "View_Count": n, "Tags": ["t", ""], "PublishedAt": "2023-01-02 03:04:05"} for s, v, n in ((-5, "old", 1), (1, "v1", 2), (2, "v1", 2), (21, "v2", {"$numberInt": "5"}))]
    comments = [{"_id": oid(start + 22, 2), "Comment_Id": "c", "Video_Id": "v2", "Comment_Text": " 12 \n{}", "Comment_Author": None}]
    exports = {}
    for name, documents in (("channels", channels), ("videos", videos), ("comments", comments)):
        exports[name] = os.path.join(scratch, f"{name}.json")
        with open(exports[name], "w") as file:
            file.writelines(json.dumps(d) + "\n" for d in documents)
    got = import_collections(spark, exports, f"{scratch}/lake").orderBy("visit").collect()
    assert [(r.visit, r.channel_id, r.videos, r.comments, int(r.views)) for r in got] == [(1, "a", 2, 0, 4), (2, "b", 0, 0, 0), (3, "a", 1, 1, 5)]
    assert got[1].harvested_at.timestamp() == start + 10
    lake = {name: frame.collect() for name, frame in read_lake(spark, f"{scratch}/lake").items()}
    assert {(r.channel_views, r.channel_name, r.playlist_name) for r in lake["channels"]} == {(v, 'Ä "x"', "") for v in (7, 9_000_000_000, None)}
    assert {(r.published_date, tuple(r.tags)) for r in lake["videos"]} == {(dt.datetime(2023, 1, 2, 3, 4, 5), ("t", ""))}
    assert [(r.comment_text, r.comment_author, r.channel_id) for r in lake["comments"]] == [(" 12 \n{}", None, "a")]
