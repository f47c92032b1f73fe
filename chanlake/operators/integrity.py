"""Key, parent and size rules of the warehouse, as data-quality operators.

Parquet tables enforce no constraints, so the rules the relational warehouse
declares (primary keys, foreign keys, VARCHAR/TEXT sizes, 32-bit counters)
are checked here as joins and aggregations. Each harvest is its own batch:
the rows ``to_channels``, ``to_playlists``, ``to_videos`` and ``to_comments``
give it. Violation rows have the columns
``(harvest_id, table_name, row_key, channel_id, rule)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake import schemas

VIOLATION_COLUMNS = ["harvest_id", "table_name", "row_key", "channel_id", "rule"]
TABLES = list(schemas.WAREHOUSE)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def batch_index(batch: dict[str, DataFrame]) -> DataFrame:
    """Every batch row's key, owner and parent key, in one narrow frame.

    ``(harvest_id, table_name, row_key, channel_id, parent_table, parent_key)``;
    the parent columns are NULL for channels. All key and parent rules read
    this index instead of the wide batch tables.
    """
    frames = []
    for t in TABLES:
        fk, parent = schemas.FOREIGN_KEY.get(t, (None, None))
        frames.append(
            batch[t].select(
                "harvest_id",
                F.lit(t).alias("table_name"),
                F.col(schemas.PRIMARY_KEY[t]).alias("row_key"),
                "channel_id",
                F.lit(parent).cast("string").alias("parent_table"),
                (F.col(fk) if fk else F.lit(None)).cast("string").alias("parent_key"),
            )
        )
    return _union(frames)


def stored_keys(wh: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``(table_name, row_key)`` of the stored warehouse."""
    return _union(
        [
            wh[t].select(F.lit(t).alias("table_name"), F.col(schemas.PRIMARY_KEY[t]).alias("row_key"))
            for t in TABLES
        ]
    ).filter(F.col("row_key").isNotNull()).distinct()


def _key_counts(index: DataFrame) -> DataFrame:
    """Non-NULL keys per harvest and owning channel, with how many rows hold them.

    Pre-aggregating per owner first shrinks copies before the window that
    totals a key over its harvest.
    """
    per_owner = (
        index.filter(F.col("row_key").isNotNull())
        .groupBy("harvest_id", "table_name", "row_key", "channel_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    in_harvest = Window.partitionBy("harvest_id", "table_name", "row_key")
    return per_owner.withColumn("harvest_rows", F.sum("rows").over(in_harvest))


def check_primary_keys(
    batch: dict[str, DataFrame], wh: dict[str, DataFrame], index: DataFrame | None = None
) -> DataFrame:
    """Keys that are NULL, repeated within their harvest, or already stored."""
    index = batch_index(batch) if index is None else index
    null_keys = index.filter(F.col("row_key").isNull()).select(
        "harvest_id", "table_name", "row_key", "channel_id", F.lit("null_key").alias("rule")
    )
    counts = _key_counts(index)
    repeated = counts.filter(F.col("harvest_rows") >= 2).select(
        "harvest_id", "table_name", "row_key", "channel_id", F.lit("repeated_in_batch").alias("rule")
    )
    stored = counts.join(stored_keys(wh), ["table_name", "row_key"], "left_semi").select(
        "harvest_id", "table_name", "row_key", "channel_id", F.lit("already_stored").alias("rule")
    )
    return null_keys.distinct().unionByName(repeated).unionByName(stored).select(*VIOLATION_COLUMNS)


def orphan_rows(
    batch: dict[str, DataFrame], wh: dict[str, DataFrame], index: DataFrame | None = None
) -> DataFrame:
    """Child rows whose parent is neither in their harvest's batch nor stored.

    Keeps ``parent_table`` and ``parent_key`` so the ordered load can see
    whether an earlier harvest supplied the parent.
    """
    index = batch_index(batch) if index is None else index
    batch_parents = (
        index.filter(F.col("row_key").isNotNull())
        .select(
            "harvest_id",
            F.col("table_name").alias("parent_table"),
            F.col("row_key").alias("parent_key"),
        )
        .distinct()
    )
    stored_parents = stored_keys(wh).select(
        F.col("table_name").alias("parent_table"), F.col("row_key").alias("parent_key")
    )
    return (
        index.filter(F.col("parent_key").isNotNull())
        .distinct()
        .join(batch_parents, ["harvest_id", "parent_table", "parent_key"], "left_anti")
        .join(stored_parents, ["parent_table", "parent_key"], "left_anti")
    )


def check_foreign_keys(
    batch: dict[str, DataFrame], wh: dict[str, DataFrame], index: DataFrame | None = None
) -> DataFrame:
    """Playlists, videos and comments whose non-NULL parent is missing."""
    return (
        orphan_rows(batch, wh, index)
        .select("harvest_id", "table_name", "row_key", "channel_id", F.lit("missing_parent").alias("rule"))
        .distinct()
    )


def _limit_rules(table: str, int32: bool) -> list[Column]:
    rules = []
    for c in schemas.SHORT_TEXT[table]:
        rules.append(F.when(F.length(c) > schemas.SHORT_TEXT_MAX_CHARS, F.lit(f"{c}_too_long")))
    for c in schemas.LONG_TEXT[table]:
        rules.append(F.when(F.octet_length(c) > schemas.LONG_TEXT_MAX_BYTES, F.lit(f"{c}_too_long")))
    if int32:
        for c in schemas.INT32_COUNTERS[table]:
            outside = (F.col(c) < schemas.INT32_MIN) | (F.col(c) > schemas.INT32_MAX)
            rules.append(F.when(outside, F.lit(f"{c}_over_int32")))
    return rules


def column_limit_rows(frame: DataFrame, table: str, int32: bool = False, null_key: bool = False) -> DataFrame:
    """One row per failed size rule of each row of one table, with its key.

    With ``null_key``, a NULL key is reported in the same pass as rule ``null_key``.
    """
    rules = _limit_rules(table, int32)
    if null_key:
        rules.append(F.when(F.col(schemas.PRIMARY_KEY[table]).isNull(), F.lit("null_key")))
    failed = F.array_compact(F.array(*rules))
    return frame.select(
        *[c for c in ("harvest_id", "channel_id") if c in frame.columns],
        F.lit(table).alias("table_name"),
        F.col(schemas.PRIMARY_KEY[table]).alias("row_key"),
        F.explode(failed).alias("rule"),
    )


def check_column_limits(batch: dict[str, DataFrame], int32: bool = False) -> DataFrame:
    """Values too long for their declared column, and optionally counters over 32 bits.

    Short text is measured in Unicode code points, long text in UTF-8 bytes.
    """
    return (
        _union([column_limit_rows(batch[t], t, int32) for t in TABLES])
        .select(*VIOLATION_COLUMNS)
        .distinct()
    )


def batch_violations(
    batch: dict[str, DataFrame], wh: dict[str, DataFrame], index: DataFrame | None = None
) -> DataFrame:
    """All violations of the load rules, against the warehouse as given."""
    return (
        check_primary_keys(batch, wh, index)
        .unionByName(check_foreign_keys(batch, wh, index))
        .unionByName(check_column_limits(batch, int32=False))
    )


def load_units(lake_channels: DataFrame) -> DataFrame:
    """The distinct ``(harvest_id, channel_id)`` a load decides on."""
    return lake_channels.select("harvest_id", "channel_id").distinct()


def batch_row_counts(index: DataFrame) -> DataFrame:
    """Batch rows per harvest, channel and table, in one aggregation over the index."""
    return index.groupBy("harvest_id", "channel_id").agg(
        *[F.count(F.when(F.col("table_name") == t, 1)).alias(f"{t[:-1]}_rows") for t in TABLES]
    )


def load_channels(
    lake: dict[str, DataFrame], batch: dict[str, DataFrame], wh: dict[str, DataFrame]
) -> DataFrame:
    """All-or-nothing decision per harvested channel against the warehouse as given.

    One violation in any of its four tables rejects the channel; a channel
    already stored is rejected.
    """
    index = batch_index(batch)
    violations = (
        batch_violations(batch, wh, index)
        .groupBy("harvest_id", "channel_id")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    units = load_units(lake["channels"])
    counts = batch_row_counts(index)
    out = units.join(violations, ["harvest_id", "channel_id"], "left").join(
        counts, ["harvest_id", "channel_id"], "left"
    )
    n = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    return out.select(
        "harvest_id",
        "channel_id",
        (n == 0).alias("accepted"),
        n.alias("violations"),
        *[F.coalesce(F.col(f"{t[:-1]}_rows"), F.lit(0)).cast("bigint").alias(f"{t[:-1]}_rows") for t in TABLES],
    )


# --- audits of the stored warehouse ----------------------------------------


def warehouse_integrity_report(wh: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated keys, missing parents and overlong values in the stored tables."""
    frames = []
    for t in TABLES:
        key = schemas.PRIMARY_KEY[t]
        rows = wh[t]
        frames.append(
            rows.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2)
            .select(F.lit(t).alias("table_name"), F.col(key).alias("row_key"), F.lit("repeated_key").alias("rule"))
        )
        # NULL keys and overlong values are row-level rules: one pass per table.
        frames.append(column_limit_rows(rows, t, null_key=True).select("table_name", "row_key", "rule"))
    for t, (fk, parent) in schemas.FOREIGN_KEY.items():
        parent_keys = wh[parent].select(F.col(schemas.PRIMARY_KEY[parent]).alias(fk))
        frames.append(
            wh[t]
            .filter(F.col(fk).isNotNull())
            .join(parent_keys, fk, "left_anti")
            .select(
                F.lit(t).alias("table_name"),
                F.col(schemas.PRIMARY_KEY[t]).alias("row_key"),
                F.lit("missing_parent").alias("rule"),
            )
        )
    return _union(frames).distinct()


def int32_overflow_report(wh: dict[str, DataFrame]) -> DataFrame:
    """Stored counters outside the 32-bit range of the original INT columns."""
    frames = []
    for t in ("channels", "videos"):
        key = schemas.PRIMARY_KEY[t]
        cols = schemas.INT32_COUNTERS[t]
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        frames.append(
            wh[t]
            .select(F.col(key).alias("row_key"), F.explode(pairs).alias("_p"))
            .select(
                F.lit(t).alias("table_name"),
                "row_key",
                F.col("_p.column_name").alias("column_name"),
                F.col("_p.value").alias("value"),
            )
            .filter((F.col("value") < schemas.INT32_MIN) | (F.col("value") > schemas.INT32_MAX))
        )
    return _union(frames)
