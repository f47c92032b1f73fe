"""The append-only lake: Parquet datasets partitioned by harvest.

Layout under a lake root::

    channels/harvest_id=<id>/part-*.parquet     (likewise videos, comments, quarantine)
    units/part-*.parquet                        the channels that each harvest holds
    deleted/...                                 keys of deleted rows
    _harvests/part-*.parquet                    one row per harvest and write attempt

Rows carry their write attempt, and readers see those of logged attempts only (see
:mod:`chanlake.sources.attempts`). A harvest stopped half-way is invisible, and
what it left behind stays so when the harvest is run again.

The lake remembers which channels a harvest holds. Appending adds only channels that
it lacks: a rerun adds nothing, a channel whose responses came late is added beside
those stored, and its earlier entries leave the quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake import schemas
from chanlake.sources.attempts import ATTEMPT, VERSION, Keys, deletions_path, deletions_schema, new_attempt, next_version, visible, write_deletions
from chanlake.sources.workspace import dataset_exists, materialize

DATASETS = list(schemas.LAKE)
QUARANTINE = "quarantine"
UNITS = "units"
COMMITS = "_harvests"
UNIT = ("harvest_id", "channel_id")
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("harvest_id", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        ATTEMPT,
        VERSION,
    ]
)
STORED = schemas.LAKE | {
    QUARANTINE: T.StructType([T.StructField(c, T.StringType(), True) for c in (*UNIT, "dataset", "record_id", "reason")]),
    UNITS: T.StructType([T.StructField(c, T.StringType(), True) for c in UNIT]),
}
DELETED_BY: dict[str, list[Keys]] = {
    "channels": [UNIT],
    "videos": [UNIT, ("video_id",)],
    "comments": [UNIT, ("video_id",)],
    QUARANTINE: [UNIT],
    UNITS: [],
}


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def create_lake(spark: SparkSession, root: str) -> None:
    """Create the empty datasets of a lake if they are missing."""
    wanted = {_path(root, d): (T.StructType([*schema.fields, ATTEMPT]), () if d == UNITS else ("harvest_id",)) for d, schema in STORED.items()}
    wanted |= {deletions_path(root, d, keys): (deletions_schema(keys), ()) for d, sets in DELETED_BY.items() for keys in sets}
    wanted[_path(root, COMMITS)] = COMMIT_SCHEMA, ()
    for path, (schema, partitions) in wanted.items():
        if not dataset_exists(spark, path, schema):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions).parquet(path)


def committed_harvests(spark: SparkSession, root: str) -> DataFrame:
    """The commit log: a row for each harvest that a write attempt changed."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(_path(root, COMMITS))


def _read(spark: SparkSession, root: str, dataset: str, harvest_id: str | None = None) -> DataFrame:
    schema = STORED[dataset]
    rows = spark.read.schema(T.StructType([*schema.fields, ATTEMPT])).parquet(_path(root, dataset))
    if harvest_id is not None:
        rows = rows.filter(F.col("harvest_id") == F.lit(harvest_id))
    return visible(spark, rows, committed_harvests(spark, root), root, dataset, DELETED_BY[dataset]).select(*schema.fieldNames())


def read_lake(spark: SparkSession, root: str, harvest_id: str | None = None) -> dict[str, DataFrame]:
    """The three lake datasets with their declared schemas, without storage ids.

    With ``harvest_id``, only that harvest is read; the filter is on the
    partition column, so other harvests' files are not opened.
    """
    return {d: _read(spark, root, d, harvest_id) for d in DATASETS}


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records that harvests set aside, with the reason; those of recovered channels are gone."""
    return _read(spark, root, QUARANTINE)


def write_lake(
    spark: SparkSession, records: dict[str, DataFrame], root: str, harvests: DataFrame, deleted: dict[tuple[str, Keys], DataFrame] | None = None
) -> None:
    """Write records and delete rows of earlier writes, visible together once all is written.

    ``deleted`` gives the keys to delete by dataset and key columns (see
    ``DELETED_BY``); ``harvests`` names the harvests that the log reports as changed.
    """
    attempt = new_attempt()
    for dataset, frame in records.items():
        rows = frame.select(*STORED[dataset].fieldNames(), F.lit(attempt).alias("attempt"))
        if dataset == UNITS:
            rows.write.mode("append").parquet(_path(root, dataset))
        else:  # a harvest's rows go to a few full files, not to one from each task
            rows.hint("rebalance", "harvest_id").write.mode("append").partitionBy("harvest_id").parquet(_path(root, dataset))
    write_deletions(deleted or {}, root, attempt)
    version = F.lit(next_version(committed_harvests(spark, root))).cast("long")
    entry = harvests.select("harvest_id", F.current_timestamp().alias("committed_at"), F.lit(attempt).alias("attempt"), version.alias("version"))
    entry.coalesce(1).write.mode("append").parquet(_path(root, COMMITS))


def _units(records: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [f.select(*UNIT) for f in records.values()]).distinct()


def append_lake(spark: SparkSession, records: dict[str, DataFrame], root: str) -> DataFrame:
    """Append a harvest's channel, video and comment records to the lake.

    Existing rows, repeated harvests and exact copies are all kept. Of harvests
    that the lake holds, only channels that they lack are added. ``records`` may also
    hold the ``quarantine``, which replaces what it held of the channels added
    or set aside again. An empty record set adds no rows and no empty harvest. The
    records are read several times, so pass materialised frames. Returns the commit log.
    """
    create_lake(spark, root)
    given = {d: records[d] for d in (*DATASETS, QUARANTINE) if d in records}
    # Narrow and staged: the same channels decide what is written in every dataset.
    arriving = materialize(spark, _units(given).join(_read(spark, root, UNITS), [*UNIT], "left_anti"), "arriving")
    fresh = {d: frame.join(arriving, [*UNIT], "left_semi") for d, frame in given.items()}
    fresh[UNITS] = _units({d: fresh[d] for d in DATASETS})
    deleted = {(QUARANTINE, UNIT): arriving} if QUARANTINE in given else {}
    write_lake(spark, fresh, root, arriving.select("harvest_id").distinct(), deleted)
    return committed_harvests(spark, root)


def replace_channels(spark: SparkSession, records: dict[str, DataFrame], units: DataFrame, root: str) -> None:
    """Put ``records`` in the place of all that the lake holds of ``units`` (harvest_id, channel_id), in one step.

    For harvests whose responses are still landing: each recomputation replaces
    what the previous one wrote, quarantine included.
    """
    create_lake(spark, root)
    new = {d: records[d] for d in (*DATASETS, QUARANTINE)}
    new[UNITS] = _units({d: records[d] for d in DATASETS})
    write_lake(spark, new, root, units.select("harvest_id").distinct(), {(d, UNIT): units for d in (*DATASETS, QUARANTINE)})


def seed_lake(spark: SparkSession, lake: dict[str, DataFrame], root: str) -> None:
    """Copy existing lake datasets, as they are, into a lake root and commit them."""
    append_lake(spark, lake, root)


def lake_summary(lake: dict[str, DataFrame]) -> DataFrame:
    """Rows per dataset and harvest, and distinct videos for videos and comments."""
    frames = []
    for dataset in DATASETS:
        frame = lake[dataset]
        videos = (
            F.count_distinct("video_id") if "video_id" in frame.columns else F.lit(None).cast("bigint")
        )
        frames.append(
            frame.groupBy("harvest_id").agg(
                F.lit(dataset).alias("dataset"),
                F.count(F.lit(1)).alias("row_count"),
                videos.alias("videos"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames).select(
        "dataset", "harvest_id", "row_count", "videos"
    )
