"""Continuous service: harvest each requested channel once it is complete, and load it whole.

Responses stream in, in the order they were fetched. A channel stays open until
every API call that it needs is answered, or until its wait is over. Then it closes:
it is harvested from the responses fetched so far and loaded into the warehouse, as a
batch of its own. Later responses change nothing, so no video reaches the lake
after its channel has been loaded without it.

When a channel is complete follows from the landed responses alone. Each new copy
of a search page starts an epoch with its own list of videos. Within an epoch every
needed call is answered from the time a usable copy lands until an unusable one
replaces it; the channel is complete at the first moment when all of them are.

Landed responses and closed channels are kept by micro-batch under the lake, and a
replayed micro-batch replaces what it wrote. Lake and warehouse add each channel
once. So stops, restarts and other cuts of the stream change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chanlake import schemas
from chanlake.operators.extract import distinct_requests, listed_videos, search_pages
from chanlake.plans.harvest import run_harvest
from chanlake.plans.load import load_lake_to_warehouse
from chanlake.sources import lake as lake_store
from chanlake.sources import warehouse as wh_store
from chanlake.sources.responses import KEY, is_malformed
from chanlake.sources.workspace import dataset_exists, materialize

UNIT = ["harvest_id", "channel_id"]
LANDED, CLOSED = "_landed", "_closed"
CLOSED_SCHEMA = "harvest_id string, channel_id string, closed_at timestamp"
LAST_BATCH = (1 << 62) - 1
SEPARATOR = "\x01"  # sorts before every character of an id


def _own_harvest(*parts: str) -> Column:
    """An id under which a channel, or one of its epochs, is treated as a harvest of its own."""
    return F.concat_ws(SEPARATOR, *parts)


def _versions(responses: DataFrame) -> DataFrame:
    """Each response key's counted copies over time: ``body`` counts from ``since`` until before ``until``."""
    copies = responses.groupBy(*KEY, F.col("fetched_at").alias("since")).agg(F.max("body").alias("body"))
    return copies.withColumn("until", F.lead("since").over(Window.partitionBy(*KEY).orderBy("since")))


def completion_times(spark: SparkSession, units: DataFrame, responses: DataFrame, max_videos: int = 50) -> DataFrame:
    """The first moment at which each of ``units`` (harvest_id, channel_id) had no open call; others give no row."""
    versions = materialize(spark, _versions(responses), "versions", ["resource"])
    searches = versions.filter("resource = 'search'").withColumnRenamed("request_id", "channel_id").join(units, UNIT, "left_semi")
    starts = searches.select(*UNIT, F.col("since").alias("start")).distinct()
    starts = starts.withColumn("end", F.lead("start").over(Window.partitionBy(*UNIT).orderBy("start")))
    epochs = materialize(spark, starts.withColumn("epoch", _own_harvest("harvest_id", F.unix_micros("start").cast("string"))), "epochs")

    counted = (F.col("since") <= F.col("start")) & (F.col("until").isNull() | (F.col("until") > F.col("start")))
    seen = searches.join(epochs, UNIT).filter(counted)
    seen = seen.select(F.col("epoch").alias("harvest_id"), "resource", F.col("channel_id").alias("request_id"), "page_no", "body")
    pages = search_pages(epochs.select(F.col("epoch").alias("harvest_id"), "channel_id"), seen, max_videos)
    listed = materialize(spark, listed_videos(pages, max_videos).withColumnRenamed("harvest_id", "epoch"), "listed")

    failed = listed.filter("error is not null").select("epoch", "channel_id")
    good = epochs.join(failed, ["epoch", "channel_id"], "left_anti")
    at_once = F.explode(F.array(F.lit("channels"), F.lit("playlists"))).alias("resource")
    per_video = F.explode(F.array(F.lit("videos"), F.lit("commentThreads"))).alias("resource")
    videos = good.join(listed.select("epoch", "channel_id", "video_id").distinct(), ["epoch", "channel_id"])
    calls = good.select(*UNIT, "start", "end", at_once, F.col("channel_id").alias("request_id")).unionByName(
        videos.select(*UNIT, "start", "end", per_video, F.col("video_id").alias("request_id"))
    )
    needed = calls.groupBy(*UNIT, "start").agg(F.count("*").alias("needed"))

    usable = versions.filter((F.col("page_no") == 0) & ~is_malformed(F.col("body"))).select("harvest_id", "resource", "request_id", "since", "until")
    answered = calls.join(usable, ["harvest_id", "resource", "request_id"])
    answered = answered.filter((F.col("end").isNull() | (F.col("since") < F.col("end"))) & (F.col("until").isNull() | (F.col("until") > F.col("start"))))
    change = F.inline(F.array(F.struct(F.greatest("since", "start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("by"))))
    changes = answered.select(*UNIT, "start", "end", change).filter("at is not null and (end is null or at < end)")
    changes = changes.groupBy(*UNIT, "start", "at").agg(F.sum("by").alias("by"))
    so_far = F.sum("by").over(Window.partitionBy(*UNIT, "start").orderBy("at"))
    complete = changes.withColumn("answered", so_far).join(needed, [*UNIT, "start"]).filter("answered = needed")
    return complete.groupBy(*UNIT).agg(F.min("at").alias("complete_at"))


def _harvest_closed(spark: SparkSession, closing: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    """Harvest each closing channel, as a harvest of its own, from the responses it had when it closed."""
    own = closing.withColumn("own", _own_harvest(*UNIT))
    in_time = F.col("fetched_at") <= F.col("closed_at")
    columns = [F.col("own").alias("harvest_id"), *[c for c in schemas.RESPONSES.fieldNames() if c != "harvest_id"]]
    of_channel = responses.filter(F.col("resource").isin("channels", "playlists", "search")).withColumn("channel_id", F.col("request_id"))
    of_channel = materialize(spark, of_channel.join(own, UNIT).filter(in_time).select(*columns), "channel_responses")
    latest = of_channel.groupBy(*KEY).agg(F.max(F.struct("fetched_at", "body")).alias("copy")).select(*KEY, "copy.body")
    requests = own.select(F.col("own").alias("harvest_id"), "channel_id", "requested_at")
    listed = listed_videos(search_pages(requests, latest)).filter("error is null").select(F.col("harvest_id").alias("own"), "video_id").distinct()
    wanted = own.join(listed, "own").select("harvest_id", "own", "closed_at", F.col("video_id").alias("request_id"))
    of_video = responses.filter(F.col("resource").isin("videos", "commentThreads")).join(wanted, ["harvest_id", "request_id"]).filter(in_time).select(*columns)
    return run_harvest(spark, requests, of_channel.unionByName(of_video))


def close_channels(
    spark: SparkSession, requests: DataFrame, batch_id: int, lake_root: str, warehouse_root: str, max_wait_hours: int, ended: bool = False
) -> None:
    """Harvest and load the channels whose closing time has passed, or all that are open if the stream has ``ended``."""
    responses = spark.read.schema(schemas.RESPONSES).parquet(f"{lake_root}/{LANDED}").filter(F.col("batch") <= batch_id).drop("batch")
    closed = read_closed(spark, lake_root, before=batch_id)
    started = requests.groupBy("harvest_id").agg(F.min("requested_at").alias("requested_at"))
    open_ = materialize(spark, distinct_requests(requests).join(closed, UNIT, "left_anti").join(started, "harvest_id"), "open_channels")
    responses = responses.join(open_.select("harvest_id").distinct(), "harvest_id", "left_semi").select(*schemas.RESPONSES.fieldNames())
    deadline = F.col("requested_at") + F.make_dt_interval(hours=F.lit(max_wait_hours))
    times = open_.join(completion_times(spark, open_.select(*UNIT), responses), UNIT, "left")
    times = times.withColumn("closed_at", F.least("complete_at", deadline))  # least() passes over NULL
    if not ended:  # more responses may still come with the latest time seen
        latest = spark.read.schema(schemas.RESPONSES).parquet(f"{lake_root}/{LANDED}").filter(F.col("batch") <= batch_id).agg(F.max("fetched_at")).first()[0]
        times = times.filter(F.col("closed_at") < F.lit(latest))
    closing = materialize(spark, times.select(*UNIT, "requested_at", "closed_at"), "closing")
    if not closing.isEmpty():
        records = _harvest_closed(spark, closing, responses)
        real = lambda frame: frame.withColumn("harvest_id", F.split_part("harvest_id", F.lit(SEPARATOR), F.lit(1)))
        lake_store.append_lake(spark, {d: real(records[d]) for d in (*lake_store.DATASETS, lake_store.QUARANTINE)}, lake_root)
        # Batches are loaded by their time, then id: the order in which channels closed.
        order = closing.select(_own_harvest(*UNIT).alias("harvest_id"), "closed_at")
        channels = records["channels"].drop("harvested_at").join(order, "harvest_id").withColumnRenamed("closed_at", "harvested_at")
        load_lake_to_warehouse(spark, {**{d: records[d] for d in lake_store.DATASETS}, "channels": channels}, warehouse_root)
    closing.select(*UNIT, "closed_at").write.mode("overwrite").parquet(f"{lake_root}/{CLOSED}/batch={batch_id}")


def read_closed(spark: SparkSession, lake_root: str, before: int = LAST_BATCH + 1) -> DataFrame:
    """Closed channels and when they closed."""
    if not dataset_exists(spark, f"{lake_root}/{CLOSED}", spark.createDataFrame([], CLOSED_SCHEMA).schema):
        return spark.createDataFrame([], CLOSED_SCHEMA)
    stored = spark.read.schema(f"{CLOSED_SCHEMA}, batch long").parquet(f"{lake_root}/{CLOSED}")
    return stored.filter(F.col("batch") < before).drop("batch")


def start_channel_service(
    spark: SparkSession,
    requests: DataFrame,
    responses_path: str,
    lake_root: str,
    warehouse_root: str,
    checkpoint_path: str,
    max_wait_hours: int = 48,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the service on a folder where response files land in the order they were fetched."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{lake_root}/{LANDED}/batch={batch_id}")
        close_channels(spark, requests, batch_id, lake_root, warehouse_root, max_wait_hours)

    stream = spark.readStream.schema(schemas.RESPONSES).option("maxFilesPerTrigger", files_per_trigger).parquet(responses_path)
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def finish_channel_service(spark: SparkSession, requests: DataFrame, lake_root: str, warehouse_root: str, max_wait_hours: int = 48) -> DataFrame:
    """Close what is still open once no more responses come, and report every requested channel.

    One row per requested channel: when it closed, whether it was ``quarantined``,
    ``loaded`` or ``rejected``, and its kept videos and comments.
    """
    close_channels(spark, requests, LAST_BATCH, lake_root, warehouse_root, max_wait_hours, ended=True)
    lake = lake_store.read_lake(spark, lake_root)
    quarantined = lake_store.read_quarantine(spark, lake_root).filter("dataset = 'channels'").select(*UNIT, F.lit(True).alias("quarantined")).distinct()
    accepted = wh_store.read_decisions(spark, warehouse_root).filter("accepted").select(F.col("harvest_id").alias("own"), F.lit(True).alias("accepted"))
    counts = {d: lake[d].groupBy(*UNIT).agg(F.count("*").alias(d)) for d in ("videos", "comments")}
    rows = read_closed(spark, lake_root).withColumn("own", _own_harvest(*UNIT)).join(accepted, "own", "left").join(quarantined, UNIT, "left")
    outcome = F.when(F.col("quarantined"), "quarantined").when(F.col("accepted"), "loaded").otherwise("rejected").alias("outcome")
    rows = rows.join(counts["videos"], UNIT, "left").join(counts["comments"], UNIT, "left")
    return rows.select(*UNIT, "closed_at", outcome, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
