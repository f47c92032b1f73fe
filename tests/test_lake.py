"""Append-only lake: copies kept, reruns not doubled, unfinished harvests hidden."""

from __future__ import annotations

from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.sources import lake as lake_store
from chanlake.sources.tables import read_lake_tables


def counts(spark, root):
    return {
        (r.dataset, r.harvest_id): r.row_count
        for r in lake_store.lake_summary(lake_store.read_lake(spark, root)).collect()
    }


def test_append_keeps_copies_and_rerun_adds_nothing(spark, sf0001, scratch):
    root = f"{scratch}/lake"
    lake = read_lake_tables(spark, sf0001)
    lake_store.append_lake(spark, lake, root)
    first = counts(spark, root)
    want = {}
    for d, frame in lake.items():
        for r in frame.groupBy("harvest_id").count().collect():
            want[(d, r.harvest_id)] = r["count"]
    assert first == want

    # The same harvests again: already committed, nothing is added.
    lake_store.append_lake(spark, lake, root)
    assert counts(spark, root) == first

    # The same channels under a new harvest id are stored as a second copy.
    renamed = {d: f.withColumn("harvest_id", F.concat(f.harvest_id, F.lit("-again"))) for d, f in lake.items()}
    lake_store.append_lake(spark, renamed, root)
    after = counts(spark, root)
    assert len(after) == 2 * len(first)
    assert all(after[(d, h + "-again")] == n for (d, h), n in first.items())


def test_late_channel_of_a_known_harvest_is_kept(spark, sf0001, scratch):
    root = f"{scratch}/lake"
    lake = read_lake_tables(spark, sf0001)
    harvest = lake["channels"].groupBy("harvest_id").agg(F.max("channel_id").alias("last")).filter("harvest_id is not null")
    early = {d: f.join(harvest, "harvest_id").filter("channel_id < last").select(*f.columns) for d, f in lake.items()}
    everything = {d: f.join(harvest, "harvest_id", "left_semi").select(*f.columns) for d, f in lake.items()}
    lake_store.append_lake(spark, early, root)
    for _ in range(2):  # the second time adds nothing
        lake_store.append_lake(spark, everything, root)
        stored = lake_store.read_lake(spark, root)
        assert {d: f.count() for d, f in stored.items()} == {d: f.count() for d, f in everything.items()}


def test_empty_append_adds_no_harvest(spark, scratch):
    root = f"{scratch}/lake"
    empty = {d: spark.createDataFrame([], schemas.LAKE[d]) for d in schemas.LAKE}
    lake_store.append_lake(spark, empty, root)
    assert counts(spark, root) == {}
    assert lake_store.committed_harvests(spark, root).count() == 0
    assert all(f.count() == 0 for f in lake_store.read_lake(spark, root).values())


def test_uncommitted_partitions_are_invisible_and_replaced(spark, sf0001, scratch):
    root = f"{scratch}/lake"
    lake = read_lake_tables(spark, sf0001)
    lake_store.create_lake(spark, root)
    # An interrupted append: partitions written, commit never recorded.
    lake["videos"].write.mode("append").partitionBy("harvest_id").parquet(f"{root}/videos")
    assert counts(spark, root) == {}
    lake_store.append_lake(spark, lake, root)
    got = counts(spark, root)
    for r in lake["videos"].groupBy("harvest_id").count().collect():
        assert got[("videos", r.harvest_id)] == r["count"]


def test_read_one_harvest(spark, sf0001, scratch):
    root = f"{scratch}/lake"
    lake = read_lake_tables(spark, sf0001)
    lake_store.append_lake(spark, lake, root)
    some = lake["channels"].first().harvest_id
    one = lake_store.read_lake(spark, root, some)
    assert {r.harvest_id for f in one.values() for r in f.select("harvest_id").distinct().collect()} == {some}
    assert one["channels"].schema == schemas.LAKE_CHANNELS


def test_leftovers_of_a_stopped_write_never_appear(spark, sf0001, scratch):
    root = f"{scratch}/lake"
    lake = read_lake_tables(spark, sf0001)
    lake_store.create_lake(spark, root)
    # A stopped append: rows written under an attempt that was never logged.
    lake["comments"].withColumn("attempt", F.lit("stopped")).write.mode("append").partitionBy("harvest_id").parquet(f"{root}/comments")
    # The retry keeps no comments at all.
    lake_store.append_lake(spark, lake | {"comments": lake["comments"].limit(0)}, root)
    stored = lake_store.read_lake(spark, root)
    assert stored["comments"].count() == 0 and stored["videos"].count() == lake["videos"].count()


def test_recovered_channel_leaves_the_quarantine(spark, scratch):
    root = f"{scratch}/lake"
    failed = [("h", c, "channels", c, "channels response missing") for c in ("UC1", "UC2")]
    quarantine = lambda rows: spark.createDataFrame(rows, lake_store.STORED["quarantine"])
    empty = {d: spark.createDataFrame([], schemas.LAKE[d]) for d in schemas.LAKE}
    for _ in range(2):  # set aside again: still one entry each
        lake_store.append_lake(spark, empty | {"quarantine": quarantine(failed)}, root)
        assert lake_store.read_quarantine(spark, root).count() == 2
    # Made-up record of the channel that answered in the end.
    channel = spark.createDataFrame([("UC1", "name", 1, 2, "", None, "PL1", "", "h", None)], schemas.LAKE["channels"])
    lake_store.append_lake(spark, empty | {"channels": channel, "quarantine": quarantine(failed[1:])}, root)
    assert [r.channel_id for r in lake_store.read_quarantine(spark, root).collect()] == ["UC2"]
    assert lake_store.read_lake(spark, root)["channels"].count() == 1
