"""Load job: lake harvests into the warehouse, oldest first, all or nothing per channel.

Harvests are taken in ascending order of their earliest ``harvested_at``
(ties by ``harvest_id``). Each is one batch, checked against the warehouse as
given *plus every row accepted from earlier harvests*, so a channel accepted
once is rejected as already stored in every later harvest.

Taken literally that is a loop over harvests. Here it is decided set-wise:

1. Rules that do not depend on earlier harvests (NULL or repeated keys,
   keys stored before the load, sizes, missing playlist parents) are
   checked for all harvests at once. A channel breaking one is rejected.
2. What earlier harvests can change is limited to keys held by more than
   one remaining channel (*contested* keys) and comments whose video only an
   earlier harvest could supply. Channels touching neither are accepted.
3. The rest is resolved in rounds. A channel is rejected once an earlier
   accepted channel holds one of its keys, and accepted once no earlier
   channel sharing a key is still undecided. The earliest undecided harvest
   always resolves, so rounds are bounded by the longest chain of harvests
   sharing keys (typically the number of times one channel was harvested),
   not by the number of harvests, and each round is a couple of joins over
   the contested keys only. The small round state is written to the
   shared checkpoint folder each round, so lineage stays short and lost
   executors recompute nothing older than one round.

The decisions equal those of loading harvest after harvest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.operators import integrity
from chanlake.operators.shaping import batch_tables
from chanlake.sources import warehouse as wh_store
from chanlake.sources.lake import read_lake
from chanlake.sources.workspace import materialize

UNIT = ["harvest_id", "channel_id"]
KEY = ["table_name", "row_key"]


def global_rank(frame: DataFrame, order: list, name: str) -> DataFrame:
    """``frame`` with a 1-based rank column over a global order, computed without one task.

    Rows are range-partitioned by the order and numbered within each
    partition; each partition's offset is the number of rows in the
    partitions before it. Only those per-partition counts (one number per
    partition) reach the driver.
    """
    spark = frame.sparkSession
    keys = [c if not isinstance(c, str) else F.col(c) for c in order]
    # Range bounds come from sampling, so the partitioned rows are stored once
    # and both the counts and the numbering read that same copy.
    ranged = materialize(
        spark, frame.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "ranked"
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*keys)))
    sizes = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in sizes:
        offsets.append((part, running))
        running += count
    offset_frame = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    return local.join(F.broadcast(offset_frame), "_part").select(
        *frame.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name)
    )


def harvest_order(lake_channels: DataFrame) -> DataFrame:
    """``(harvest_id, load_order)``: 1-based rank by earliest ``harvested_at``, then id."""
    per_harvest = lake_channels.groupBy("harvest_id").agg(F.min("harvested_at").alias("_t"))
    ranked = global_rank(per_harvest, [F.col("_t").asc_nulls_last(), F.col("harvest_id")], "load_order")
    return ranked.select("harvest_id", "load_order")


def _static_violations(
    batch: dict[str, DataFrame], wh: dict[str, DataFrame], index: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Violations independent of earlier harvests, and orphan comments.

    Orphan comments (video neither in the batch nor stored before the load)
    are returned apart, with their parent video, because an earlier harvest
    may supply that video.
    """
    orphans = integrity.orphan_rows(batch, wh, index)
    fixed_orphans = orphans.filter(F.col("table_name") != "comments").select(
        "harvest_id", "table_name", "row_key", "channel_id", F.lit("missing_parent").alias("rule")
    )
    static = (
        integrity.check_primary_keys(batch, wh, index)
        .unionByName(fixed_orphans.distinct())
        .unionByName(integrity.check_column_limits(batch, int32=False))
    )
    orphan_comments = orphans.filter(F.col("table_name") == "comments").select(
        "harvest_id", "row_key", "channel_id", F.col("parent_key").alias("video_id")
    )
    return static, orphan_comments


def ordered_decisions(
    spark: SparkSession,
    lake_channels: DataFrame,
    batch: dict[str, DataFrame],
    wh: dict[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Decide every ``(harvest_id, channel_id)`` as a harvest-by-harvest load would.

    Returns ``(decisions, violations)``: decisions have
    ``harvest_id, channel_id, load_order, accepted, violations``; violations
    are the rule rows against the state each harvest is loaded into.
    """
    order = harvest_order(lake_channels)
    units = materialize(spark, integrity.load_units(lake_channels).join(order, "harvest_id"), "units")

    index = materialize(spark, integrity.batch_index(batch), "batch_index")
    static, orphan_comments = _static_violations(batch, wh, index)
    static = materialize(spark, static, "static_violations")
    static_bad = static.select(*UNIT).distinct()

    # Distinct keys per unit, with the unit's place in the load order.
    keys = (
        index.select("harvest_id", "table_name", "row_key", "channel_id")
        .filter(F.col("row_key").isNotNull())
        .distinct()
        .join(units, UNIT)
    )
    keys = materialize(spark, keys, "keys")
    candidates = units.join(static_bad, UNIT, "left_anti")
    held = keys.join(candidates.select(*UNIT), UNIT, "left_semi")

    # Orphan comments: resolvable only by a remaining channel of an earlier harvest.
    orphan_comments = materialize(spark, orphan_comments.join(units, UNIT), "orphan_comments")
    first_supplier = (
        held.filter(F.col("table_name") == "videos")
        .groupBy(F.col("row_key").alias("video_id"))
        .agg(F.min("load_order").alias("_supply_order"))
    )
    orphan_state = orphan_comments.join(first_supplier, "video_id", "left")
    hopeless = (
        orphan_state.filter(
            F.col("_supply_order").isNull() | (F.col("_supply_order") >= F.col("load_order"))
        )
        .select(*UNIT)
        .distinct()
    )
    remaining = candidates.join(hopeless, UNIT, "left_anti")
    held = held.join(remaining.select(*UNIT), UNIT, "left_semi")
    pending = (
        orphan_state.join(remaining.select(*UNIT), UNIT, "left_semi")
        .select(*UNIT, "load_order", "video_id")
        .distinct()
    )

    # Keys whose holders may block each other, and videos pending comments wait for.
    contested = held.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_holders")).filter(F.col("_holders") >= 2)
    awaited = pending.select(F.lit("videos").alias("table_name"), F.col("video_id").alias("row_key")).distinct()
    watched = contested.select(*KEY).unionByName(awaited).distinct()
    contest = materialize(spark, held.join(watched, KEY, "left_semi").select(*KEY, *UNIT, "load_order"), "contest")

    involved = contest.select(*UNIT).unionByName(pending.select(*UNIT)).distinct()
    state = materialize(
        spark,
        remaining.join(involved, UNIT, "left_semi").select(*UNIT, "load_order", F.lit("undecided").alias("status")),
        "state",
    )

    undecided = state.filter(F.col("status") == "undecided").count()
    while undecided:
        state = materialize(spark, _resolve_round(contest, pending, state), "state")
        left = state.filter(F.col("status") == "undecided").count()
        if left >= undecided:
            raise RuntimeError("load decisions stopped progressing")
        undecided = left

    accepted = (
        remaining.join(involved, UNIT, "left_anti")
        .select(*UNIT)
        .unionByName(state.filter(F.col("status") == "accepted").select(*UNIT))
    )
    decisions, violations = _final_violations(units, keys, static, orphan_comments, accepted)
    return materialize(spark, decisions, "decisions"), violations


def _resolve_round(contest: DataFrame, pending: DataFrame, state: DataFrame) -> DataFrame:
    """One round: decide every undecided channel whose earlier rivals are decided."""
    status = state.select(*UNIT, "status")
    per_key = (
        contest.join(status, UNIT)
        .groupBy(*KEY)
        .agg(
            F.min(F.when(F.col("status") == "accepted", F.col("load_order"))).alias("_acc"),
            F.min(F.when(F.col("status") == "undecided", F.col("load_order"))).alias("_und"),
        )
    )
    # A key blocks a holder once an earlier holder is accepted; it waits while
    # an earlier holder is undecided.
    per_unit = (
        contest.join(per_key, KEY)
        .groupBy(*UNIT)
        .agg(
            F.max(F.coalesce(F.col("_acc") < F.col("load_order"), F.lit(False))).alias("_blocked"),
            F.max(F.coalesce(F.col("_und") < F.col("load_order"), F.lit(False))).alias("_waiting"),
        )
    )
    videos = per_key.filter(F.col("table_name") == "videos").select(
        F.col("row_key").alias("video_id"), "_acc", "_und"
    )
    supplied = F.coalesce(F.col("_acc") < F.col("load_order"), F.lit(False))
    maybe = F.coalesce(F.col("_und") < F.col("load_order"), F.lit(False))
    per_pending = (
        pending.join(videos, "video_id", "left")
        .groupBy(*UNIT)
        .agg(
            F.max(~supplied & maybe).alias("_pending_wait"),
            F.max(~supplied & ~maybe).alias("_pending_fail"),
        )
    )
    joined = state.join(per_unit, UNIT, "left").join(per_pending, UNIT, "left")
    blocked = F.coalesce(F.col("_blocked"), F.lit(False))
    waiting = F.coalesce(F.col("_waiting"), F.lit(False)) | F.coalesce(F.col("_pending_wait"), F.lit(False))
    failed = F.coalesce(F.col("_pending_fail"), F.lit(False))
    undecided = F.col("status") == "undecided"
    new_status = (
        F.when(~undecided, F.col("status"))
        .when(blocked, F.lit("rejected"))
        .when(waiting, F.lit("undecided"))
        .when(failed, F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    return joined.select(*UNIT, "load_order", new_status.alias("status"))


def _final_violations(
    units: DataFrame,
    keys: DataFrame,
    static: DataFrame,
    orphan_comments: DataFrame,
    accepted: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Violation rows against the state each harvest is loaded into, and the decisions."""
    accepted_keys = (
        keys.join(accepted, UNIT, "left_semi").groupBy(*KEY).agg(F.min("load_order").alias("_first"))
    )
    stored_earlier = (
        keys.join(accepted_keys, KEY)
        .filter(F.col("_first") < F.col("load_order"))
        .select("harvest_id", "table_name", "row_key", "channel_id", F.lit("already_stored").alias("rule"))
    )
    supplied = accepted_keys.filter(F.col("table_name") == "videos").select(
        F.col("row_key").alias("video_id"), "_first"
    )
    unsupplied = (
        orphan_comments.join(supplied, "video_id", "left")
        .filter(F.col("_first").isNull() | (F.col("_first") >= F.col("load_order")))
        .select(
            "harvest_id",
            F.lit("comments").alias("table_name"),
            "row_key",
            "channel_id",
            F.lit("missing_parent").alias("rule"),
        )
        .distinct()
    )
    violations = static.unionByName(stored_earlier).unionByName(unsupplied)
    counts = violations.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("_n"))
    flags = accepted.select(*UNIT, F.lit(True).alias("_accepted"))
    decisions = units.join(counts, UNIT, "left").join(flags, UNIT, "left").select(
        *UNIT,
        "load_order",
        F.coalesce("_accepted", F.lit(False)).alias("accepted"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("violations"),
    )
    return decisions, violations


def accepted_rows(batch: dict[str, DataFrame], decisions: DataFrame) -> dict[str, DataFrame]:
    """Rows of accepted channels, helpers dropped."""
    accepted = decisions.filter(F.col("accepted")).select(*UNIT)
    return {
        t: batch[t].join(accepted, UNIT, "left_semi").select(*schemas.WAREHOUSE[t].fieldNames())
        for t in schemas.WAREHOUSE
    }


def load_lake_to_warehouse(
    spark: SparkSession, lake: dict[str, DataFrame], warehouse_root: str
) -> DataFrame:
    """Load the lake's harvests into the warehouse at ``warehouse_root``.

    Creates the tables if missing, writes every violation with its rule,
    appends accepted rows of all four tables and publishes each harvest as
    one load (its id is the harvest id). Channels of a harvest that a published
    load has decided are not decided again, so a rerun adds nothing twice, and
    channels that reach a harvest later are loaded. Returns the decision of every
    channel of every harvest in ``lake``, with its order in the load that took it.
    """
    wh_store.create_warehouse(spark, warehouse_root)
    decided = wh_store.read_decisions(spark, warehouse_root).select(*UNIT)
    fresh = {d: _matching(lake[d], decided, "left_anti") for d in lake}
    batch = batch_tables(fresh)
    wh = wh_store.read_warehouse(spark, warehouse_root)
    decisions, violations = ordered_decisions(spark, fresh["channels"], batch, wh)
    decisions = materialize(spark, decisions, "decisions")
    attempt = wh_store.write_attempt(accepted_rows(batch, decisions), warehouse_root, violations, decisions)
    loads = decisions.select(F.col("harvest_id").alias("load_id"), "load_order").distinct()
    wh_store.publish_loads(loads, warehouse_root, attempt)
    return _matching(wh_store.read_decisions(spark, warehouse_root), lake["channels"].select(*UNIT), "left_semi")


def _matching(frame: DataFrame, units: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on harvest and channel, in which NULL equals NULL."""
    units = units.distinct().toDF("_harvest", "_channel")
    same = frame["harvest_id"].eqNullSafe(units["_harvest"]) & frame["channel_id"].eqNullSafe(units["_channel"])
    return frame.join(units, same, how)


def harvest_and_load(
    spark: SparkSession,
    requests: DataFrame,
    responses: DataFrame,
    lake_root: str,
    warehouse_root: str,
) -> DataFrame:
    """Harvest the requested channels into the lake, then load those new harvests.

    Older lake harvests stay in the lake but are not loaded again. Returns
    one row per requested ``(harvest_id, channel_id)`` with its outcome
    (``quarantined``, ``loaded`` or ``rejected``) and the channel's kept
    video and comment records of that harvest.
    """
    from chanlake.plans.harvest import harvest_to_lake

    _, records = harvest_to_lake(spark, requests, responses, lake_root)
    new_harvests = requests.select("harvest_id").distinct()
    lake = {
        d: frame.join(new_harvests, "harvest_id", "left_semi")
        for d, frame in read_lake(spark, lake_root).items()
    }
    decisions = load_lake_to_warehouse(spark, lake, warehouse_root)

    quarantined = (
        records["quarantine"]
        .filter(F.col("dataset") == "channels")
        .select(*UNIT, F.lit(True).alias("_quarantined"))
        .distinct()
    )
    videos = records["videos"].groupBy(*UNIT).agg(F.count(F.lit(1)).alias("videos"))
    comments = records["comments"].groupBy(*UNIT).agg(F.count(F.lit(1)).alias("comments"))
    outcome = (
        F.when(F.col("_quarantined"), F.lit("quarantined"))
        .when(F.coalesce(F.col("accepted"), F.lit(False)), F.lit("loaded"))
        .otherwise(F.lit("rejected"))
    )
    return (
        requests.select(*UNIT)
        .distinct()
        .join(quarantined, UNIT, "left")
        .join(decisions.select(*UNIT, "accepted"), UNIT, "left")
        .join(videos, UNIT, "left")
        .join(comments, UNIT, "left")
        .select(
            *UNIT,
            outcome.alias("outcome"),
            F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
            F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        )
    )


def violations_by_rule(violations: DataFrame) -> DataFrame:
    """Violations of an ordered load per table and rule, with the channels they rejected."""
    return violations.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct("harvest_id", "channel_id").alias("channels"),
    )
