"""The continuous service: when channels are complete, and what it stores of them."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from chanlake.operators.extract import distinct_requests
from chanlake.sources.tables import read_table
from chanlake.streaming.channel_service import completion_times
from tests.conftest import data_root


def parsed(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def has_open_calls(landed, channel):
    """Whether a channel needs further calls, for counted bodies by (resource, request_id, page_no)."""
    videos, page = [], 0
    while True:
        doc = landed.get(("search", channel, page))
        if doc is None or not isinstance(doc.get("items"), list):
            return True
        found = [((i.get("id") or {}).get("videoId")) for i in doc["items"]]
        if None in found:
            return True
        videos += found
        page += 1
        if not doc.get("nextPageToken") or len(videos) >= 50:
            break
    keys = [("channels", channel, 0), ("playlists", channel, 0)] + [(kind, v, 0) for v in videos[:50] for kind in ("videos", "commentThreads")]
    return any(landed.get(k) is None for k in keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completion_equals_a_replay_of_the_responses(spark, folder):
    path = os.path.join(data_root(), folder)
    units, responses = distinct_requests(read_table(spark, path, "harvest_requests")), read_table(spark, path, "api_responses")
    by_harvest = defaultdict(lambda: defaultdict(list))
    for r in responses.collect():
        by_harvest[r.harvest_id][r.fetched_at].append((r.body, r.resource, r.request_id, r.page_no))
    want = {}
    for harvest, channel in units.collect():
        landed = {}
        for at, copies in sorted(by_harvest[harvest].items()):
            landed |= {tuple(key): parsed(body) for body, *key in sorted(copies, key=str)}
            if not has_open_calls(landed, channel):
                want[harvest, channel] = at
                break
    assert {(r[0], r[1]): r[2] for r in completion_times(spark, units, responses).collect()} == want and want
