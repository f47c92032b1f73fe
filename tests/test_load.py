"""The ordered load equals loading harvest after harvest, checked by brute force.

The brute force below applies the warehouse rules one harvest at a time in
plain Python over collected rows, adding each accepted channel's keys to the
store before the next harvest, and is compared with the set-based Spark job.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.operators import integrity
from chanlake.operators.shaping import batch_tables
from chanlake.plans import load
from chanlake.sources.tables import read_lake_tables, read_warehouse_tables
from tests.conftest import data_root

PLACEHOLDER = "No Playlist Found"


def brute_force(lake_rows, wh_rows):
    stored = {t: {r[schemas.PRIMARY_KEY[t]] for r in rows if r[schemas.PRIMARY_KEY[t]] is not None} for t, rows in wh_rows.items()}
    times = {}
    for r in lake_rows["channels"]:
        t = r["harvested_at"]
        times[r["harvest_id"]] = min(times.get(r["harvest_id"], t), t)
    order = sorted(times, key=lambda h: (times[h], h))
    by_h = {d: defaultdict(list) for d in lake_rows}
    for d, rows in lake_rows.items():
        for r in rows:
            by_h[d][r["harvest_id"]].append(r)
    decisions = {}
    for rank, h in enumerate(order, start=1):
        chans = by_h["channels"][h]
        pls = [
            {
                "playlist_id": (PLACEHOLDER + ":" + r["channel_id"]) if r["playlist_id"] == PLACEHOLDER else r["playlist_id"],
                "channel_id": r["channel_id"],
                "playlist_name": r["playlist_name"],
            }
            for r in chans
        ]
        pl_of = defaultdict(list)
        for p in pls:
            pl_of[p["channel_id"]].append(p["playlist_id"])
        vids = []
        for v in by_h["videos"][h]:
            for pid in pl_of.get(v["channel_id"], [None]):
                vids.append({**v, "playlist_id": pid})
        batch = {"channels": chans, "playlists": pls, "videos": vids, "comments": by_h["comments"][h]}
        found = set()
        keys_in = {t: {r[schemas.PRIMARY_KEY[t]] for r in rows} for t, rows in batch.items()}
        for t, rows in batch.items():
            key = schemas.PRIMARY_KEY[t]
            counts = Counter(r[key] for r in rows if r[key] is not None)
            for r in rows:
                k, c = r[key], r["channel_id"]
                if k is None:
                    found.add((t, None, c, "null_key"))
                    continue
                if counts[k] >= 2:
                    found.add((t, k, c, "repeated_in_batch"))
                if k in stored[t]:
                    found.add((t, k, c, "already_stored"))
                for col in schemas.SHORT_TEXT[t]:
                    if r[col] is not None and len(r[col]) > 255:
                        found.add((t, k, c, f"{col}_too_long"))
                for col in schemas.LONG_TEXT[t]:
                    if r[col] is not None and len(r[col].encode("utf-8")) > 65535:
                        found.add((t, k, c, f"{col}_too_long"))
            if t in schemas.FOREIGN_KEY:
                fk, parent = schemas.FOREIGN_KEY[t]
                for r in rows:
                    p = r[fk]
                    if p is not None and p not in keys_in[parent] and p not in stored[parent]:
                        found.add((t, r[key], r["channel_id"], "missing_parent"))
        per_channel = Counter(v[2] for v in found)
        for c in {r["channel_id"] for r in chans}:
            ok = per_channel[c] == 0
            decisions[(h, c)] = (rank, ok, per_channel[c])
            if ok:
                for t, rows in batch.items():
                    key = schemas.PRIMARY_KEY[t]
                    stored[t] |= {r[key] for r in rows if r["channel_id"] == c and r[key] is not None}
    return decisions


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_ordered_load_equals_harvest_by_harvest(spark, folder):
    path = os.path.join(data_root(), folder)
    lake = read_lake_tables(spark, path)
    wh = read_warehouse_tables(spark, path)
    decisions, _ = load.ordered_decisions(spark, lake["channels"], batch_tables(lake), wh)
    got = {(r.harvest_id, r.channel_id): (r.load_order, r.accepted, r.violations) for r in decisions.collect()}
    want = brute_force(
        {d: [r.asDict() for r in f.collect()] for d, f in lake.items()},
        {t: [r.asDict() for r in f.collect()] for t, f in wh.items()},
    )
    assert got == want


def test_load_channels_is_the_first_harvest_view(spark, sf001):
    lake = read_lake_tables(spark, sf001)
    wh = read_warehouse_tables(spark, sf001)
    batch = batch_tables(lake)
    rows = integrity.load_channels(lake, batch, wh).collect()
    assert all(r.accepted == (r.violations == 0) for r in rows)
    assert {(r.harvest_id, r.channel_id) for r in rows} == {
        (r.harvest_id, r.channel_id) for r in lake["channels"].select("harvest_id", "channel_id").distinct().collect()
    }


def test_violations_by_rule_add_up_to_decisions(spark, sf001):
    lake = read_lake_tables(spark, sf001)
    wh = read_warehouse_tables(spark, sf001)
    decisions, violations = load.ordered_decisions(spark, lake["channels"], batch_tables(lake), wh)
    per_rule = load.violations_by_rule(violations).collect()
    assert sum(r.violations for r in per_rule) == sum(r.violations for r in decisions.collect())
    rejected = {(r.harvest_id, r.channel_id) for r in decisions.collect() if not r.accepted}
    units = {(r.harvest_id, r.channel_id) for r in decisions.collect()}
    assert {(r.harvest_id, r.channel_id) for r in violations.collect()} & units <= rejected
    assert all(r.channels >= 1 for r in per_rule)


def test_global_rank_over_many_partitions(spark):
    import random

    # Made-up harvests with many ties in time.
    rng = random.Random(7)
    rows = [(f"h{i:05d}", rng.randint(0, 300)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "harvest_id string, t int").repartition(12)
    got = {r.harvest_id: r.rk for r in load.global_rank(frame, [F.col("t"), F.col("harvest_id")], "rk").collect()}
    want = {h: i + 1 for i, (h, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert got == want
