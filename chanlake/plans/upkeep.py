"""Upkeep of a lake and a warehouse that are already filled.

Each job can be stopped and run again: readers see all of its changes or none, and
a second run finds nothing left to do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.operators import integrity
from chanlake.operators.extract import distinct_requests, open_calls, search_pages
from chanlake.operators.lake_history import latest_channel_snapshot
from chanlake.operators.shaping import batch_tables
from chanlake.plans.load import harvest_and_load
from chanlake.sources import lake as lake_store
from chanlake.sources import warehouse as wh_store
from chanlake.sources.responses import counted_responses, parse_bodies
from chanlake.sources.workspace import materialize

UNIT = ["harvest_id", "channel_id"]
ROW = ["table_name", "row_key"]
REFRESH = "refresh"


def plan_api_calls(spark: SparkSession, requests: DataFrame, responses: DataFrame, max_videos: int = 50) -> DataFrame:
    """List every API call still to be made, or made again, to complete the requested harvests.

    One row per call, with the page token to ask for and whether an unusable
    response has ``landed`` already. A complete harvest gives no row.
    """
    counted = materialize(spark, counted_responses(responses), "responses", ["resource"])
    pages = materialize(spark, search_pages(requests, counted, max_videos), "search_pages")
    return open_calls(requests, counted, pages, max_videos)


# --- late channels ----------------------------------------------------------


def harvest_again(spark: SparkSession, requests: DataFrame, responses: DataFrame, lake_root: str, warehouse_root: str) -> DataFrame:
    """Harvest the requested channels that the lake has in quarantine again, and load those that answer now.

    They join their harvest in the lake beside the channels already there, leave
    the quarantine and are loaded as that harvest's next batch. Only the responses
    of harvests with such channels are read. Returns their outcome as
    ``harvest_and_load`` does; other channels give no row.
    """
    failed = lake_store.read_quarantine(spark, lake_root).filter("dataset = 'channels'").select(*UNIT).distinct()
    started = requests.groupBy("harvest_id").agg(F.min("requested_at").alias("requested_at"))
    # Each keeps the time of its whole harvest, which its channel record carries.
    again = distinct_requests(requests).join(failed, UNIT, "left_semi").join(started, "harvest_id")
    again = materialize(spark, again.select(*schemas.REQUESTS.fieldNames()), "late_requests")
    late = responses.join(again.select("harvest_id").distinct(), "harvest_id", "left_semi")
    return harvest_and_load(spark, again, late, lake_root, warehouse_root)


def harvest_late_channels(
    spark: SparkSession, requests: DataFrame, responses: DataFrame, lake_root: str, warehouse_root: str, first_pass_hours: int = 1
) -> DataFrame:
    """Harvest and load what answered soon, then catch up on channels that failed.

    The first pass uses responses fetched within ``first_pass_hours`` of their
    harvest's first request. The second harvests the quarantined channels again
    from all responses. One row per requested channel with its outcome after each
    pass, and the videos and comments that both kept.
    """
    started = requests.groupBy("harvest_id").agg(F.min("requested_at").alias("_start"))
    soon = F.col("fetched_at") <= F.col("_start") + F.make_dt_interval(hours=F.lit(first_pass_hours))
    early = responses.join(started, "harvest_id").filter(soon).select(*responses.columns)
    first = materialize(spark, harvest_and_load(spark, requests, early, lake_root, warehouse_root), "first_pass")
    second = materialize(spark, harvest_again(spark, requests, responses, lake_root, warehouse_root), "second_pass")
    second = second.select(*UNIT, F.col("outcome").alias("_outcome"), F.col("videos").alias("_videos"), F.col("comments").alias("_comments"))
    return first.join(second, UNIT, "left").select(
        *UNIT,
        F.col("outcome").alias("first_outcome"),
        F.coalesce("_outcome", "outcome").alias("final_outcome"),
        (F.col("videos") + F.coalesce("_videos", F.lit(0))).alias("videos"),
        (F.col("comments") + F.coalesce("_comments", F.lit(0))).alias("comments"),
    )


# --- refresh ------------------------------------------------------------------


def _latest_rows(lake: dict[str, DataFrame], latest: DataFrame) -> dict[str, DataFrame]:
    """The warehouse rows of each channel's latest harvest, one per channel and key, as one batch.

    Where a channel repeats a key, the greatest row counts, comparing the columns
    in order. All rows carry the same ``harvest_id``, so that the load's rules
    see a single batch.
    """
    batch = batch_tables({d: frame.join(latest, UNIT, "left_semi") for d, frame in lake.items()})
    out = {}
    for table, rows in batch.items():
        greatest = F.max(F.struct(*schemas.WAREHOUSE[table].fieldNames())).alias("row")
        owned = rows.groupBy(F.col("channel_id").alias("owner"), F.col(schemas.PRIMARY_KEY[table]).alias("key")).agg(greatest)
        columns = [F.col("row")[c].alias(c) for c in schemas.WAREHOUSE[table].fieldNames() if c != "channel_id"]
        out[table] = owned.select(F.lit(REFRESH).alias("harvest_id"), F.col("owner").alias("channel_id"), *columns)
    return out


def refresh_warehouse(spark: SparkSession, lake: dict[str, DataFrame], warehouse_root: str) -> DataFrame:
    """Bring the stored warehouse up to each channel's latest harvest.

    A channel is refused, in all four tables, when one of its rows has a NULL
    key, a key of another channel too, a missing parent or an overlong value; its
    violations are stored. Each row of the others replaces the stored row with
    its key or is inserted, and all changes become visible together. Other stored
    rows stay. Only new rows and replaced keys are written, however large the
    warehouse is.

    One row per channel: the harvest, whether it was accepted, how many rows it
    replaced and inserted, and the summed views of its videos as stored now.
    """
    wh_store.create_warehouse(spark, warehouse_root)
    wh = wh_store.read_warehouse(spark, warehouse_root)
    latest = materialize(spark, latest_channel_snapshot(lake["channels"]).select(*UNIT), "latest_harvests")
    batch = {t: materialize(spark, rows, f"latest_{t}") for t, rows in _latest_rows(lake, latest).items()}
    index = materialize(spark, integrity.batch_index(batch), "refresh_index")
    broken = integrity.batch_violations(batch, wh, index).filter("rule <> 'already_stored'").drop("harvest_id")
    broken = materialize(spark, broken.join(latest, "channel_id"), "refresh_violations")
    refused = broken.select("channel_id").distinct()

    keys = index.select("channel_id", *ROW).join(refused, "channel_id", "left_anti")
    stored = integrity.stored_keys(wh).withColumn("stored", F.lit(True))
    keys = materialize(spark, keys.join(stored, ROW, "left").withColumn("stored", F.col("stored").isNotNull()), "refresh_keys")
    replaced = {
        (t, (key,)): keys.filter(F.col("stored") & (F.col("table_name") == t)).select(F.col("row_key").alias(key))
        for t, key in schemas.PRIMARY_KEY.items()
    }
    accepted = {t: rows.join(refused, "channel_id", "left_anti") for t, rows in batch.items()}
    wh_store.publish_change(spark, warehouse_root, REFRESH, wh_store.write_attempt(accepted, warehouse_root, broken, deleted=replaced))

    counts = keys.groupBy("channel_id").agg(F.count_if("stored").alias("replaced"), F.count_if(~F.col("stored")).alias("inserted"))
    videos = wh_store.read_warehouse(spark, warehouse_root)["videos"].select(F.col("video_id").alias("row_key"), "view_count")
    views = keys.filter("table_name = 'videos'").join(videos, "row_key").groupBy("channel_id")
    views = views.agg(F.sum(F.col("view_count").cast("decimal(38,0)")).cast("decimal(38,0)").alias("video_views"))
    flagged = latest.join(refused.withColumn("refused", F.lit(True)), "channel_id", "left")
    return flagged.join(counts, "channel_id", "left").join(views, "channel_id", "left").select(
        "channel_id",
        "harvest_id",
        F.col("refused").isNull().alias("accepted"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("replaced", "inserted")],
        F.coalesce("video_views", F.lit(0).cast("decimal(38,0)")).alias("video_views"),
    )


# --- removed videos -------------------------------------------------------------


def removed_videos(responses: DataFrame) -> DataFrame:
    """Videos whose latest usable responses list no item, with the time of those responses."""
    pages = parse_bodies(counted_responses(responses), "videos").filter((F.col("page_no") == 0) & F.col("doc.items").isNotNull())
    latest = F.max(F.struct("fetched_at", (F.size("doc.items") > 0).alias("found"))).alias("latest")
    return (
        pages.groupBy(F.col("request_id").alias("video_id"))
        .agg(latest)
        .filter(~F.col("latest.found"))
        .select("video_id", F.col("latest.fetched_at").alias("checked_at"))
    )


def purge_removed_videos(spark: SparkSession, responses: DataFrame, lake_root: str, warehouse_root: str) -> DataFrame:
    """Delete videos that the API no longer returns, with their comments, from lake and warehouse.

    Rows of every harvest and copy go; all others stay as stored, and nothing
    stored is written again. One row per deleted video with the number of rows it
    had in each table. A video harvested anew later is stored again.
    """
    wh, lake = wh_store.read_warehouse(spark, warehouse_root), lake_store.read_lake(spark, lake_root)
    tables = {"lake_video": lake["videos"], "lake_comment": lake["comments"], "wh_video": wh["videos"], "wh_comment": wh["comments"]}
    removed = materialize(spark, removed_videos(responses), "removed_videos")
    rows = [frame.select("video_id", F.lit(name).alias("held")).join(removed, "video_id", "left_semi") for name, frame in tables.items()]
    held = reduce(lambda a, b: a.unionByName(b), rows).groupBy("video_id")
    counts = held.agg(*[F.count_if(F.col("held") == name).alias(f"{name}_rows") for name in tables])
    purged = materialize(spark, removed.join(counts, "video_id"), "purged_videos")
    if purged.isEmpty():
        return purged

    ids, by_video = purged.select("video_id"), ("video_id",)
    gone = {("videos", by_video): ids, ("comments", by_video): ids}
    wh_store.publish_change(spark, warehouse_root, "purge", wh_store.write_attempt({}, warehouse_root, deleted=gone))
    harvests = spark.createDataFrame([(None,)], "harvest_id string")  # the log names no harvest: none gained records
    lake_store.write_lake(spark, {}, lake_root, harvests, gone)
    return purged


# --- exact copies -----------------------------------------------------------------


def compact_lake(spark: SparkSession, lake_root: str, wh: dict[str, DataFrame]) -> DataFrame:
    """Delete exact copies of rows from the lake, so that harvests appended twice can be loaded.

    Of rows equal in every column one stays; all others stay as they are. Only the
    channels of harvests that hold copies are written again, and readers see them
    before or after, never in between. One row per harvest: its rows left in each
    dataset, how many were removed, and how many of its channels the load rules
    reject with the copies but accept without them, against the warehouse ``wh``.
    """
    lake = lake_store.read_lake(spark, lake_root)
    accepted = lambda tables: integrity.load_channels(tables, batch_tables(tables), wh).filter("accepted").select(*UNIT)
    rows = lambda tables: lake_store.lake_summary(tables).groupBy("harvest_id").pivot("dataset", lake_store.DATASETS).agg(F.sum("row_count"))
    loadable = materialize(spark, accepted(lake), "loadable")
    before = materialize(spark, rows(lake), "rows_before")

    # Equal rows have equal hashes; the few others that do are told apart when copies are dropped.
    hashed = [frame.select(*UNIT, F.xxhash64(F.lit(d), *frame.columns).alias("row")) for d, frame in lake.items()]
    doubled = reduce(lambda a, b: a.unionByName(b), hashed).groupBy(*UNIT, "row").count().filter("count > 1")
    doubled = materialize(spark, doubled.select(*UNIT).distinct(), "doubled_channels")
    if not doubled.isEmpty():
        kept = {d: materialize(spark, frame.join(doubled, UNIT, "left_semi").distinct(), f"compacted_{d}") for d, frame in lake.items()}
        lake_store.write_lake(spark, kept, lake_root, doubled.select("harvest_id").distinct(), {(d, lake_store.UNIT): doubled for d in kept})

    lake = lake_store.read_lake(spark, lake_root)
    unblocked = accepted(lake).join(loadable, UNIT, "left_anti").groupBy("harvest_id").agg(F.count("*").alias("unblocked"))
    left = rows(lake).select("harvest_id", *[F.coalesce(d, F.lit(0)).alias(f"{d[:-1]}_rows") for d in lake])
    total = sum(F.coalesce(d, F.lit(0)) for d in lake)
    removed = F.col("total") - sum(F.col(f"{d[:-1]}_rows") for d in lake)
    joined = left.join(before.select("harvest_id", total.alias("total")), "harvest_id").join(unblocked, "harvest_id", "left")
    return joined.select(*left.columns, removed.alias("removed"), F.coalesce("unblocked", F.lit(0)).alias("unblocked"))
