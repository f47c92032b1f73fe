"""Stages the warehouse for a relational database that enforces its declared rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.operators import integrity
from chanlake.sources.workspace import materialize

REFUSED = "refused"


def stage_relational_export(spark: SparkSession, wh: dict[str, DataFrame], out: str) -> DataFrame:
    """Split the stored warehouse into rows that the declared tables accept and rows they would refuse.

    A row is refused for itself when it breaks a key, parent or size rule or
    holds a counter beyond 32 bits, and for its parent when that is refused,
    down the chain of channels, playlists, videos and comments. ``out`` gets one
    dataset per table with the accepted rows as stored, ready to insert in that
    order, and one in ``refused/<table>`` with the others and every rule they break.

    One row per refused row: its table, key and ``reason`` (``self`` or ``parent``).
    """
    overflow = integrity.int32_overflow_report(wh).select("table_name", "row_key", F.concat("column_name", F.lit("_over_int32")).alias("rule"))
    broken = integrity.warehouse_integrity_report(wh).unionByName(overflow).groupBy("table_name", "row_key")
    broken = materialize(spark, broken.agg(F.sort_array(F.collect_set("rule")).alias("rules")), "broken_rows")
    refused: dict[str, DataFrame] = {}
    for table, key in schemas.PRIMARY_KEY.items():
        own = broken.filter(F.col("table_name") == table).select("row_key", "rules")
        if table in schemas.FOREIGN_KEY:
            parent_key, parent = schemas.FOREIGN_KEY[table]
            parents = refused[parent].select(F.col("row_key").alias(parent_key))
            orphans = wh[table].join(parents, parent_key, "left_semi").select(F.col(key).alias("row_key")).distinct()
            own = own.join(orphans.withColumn("orphan", F.lit(True)), "row_key", "full")
        rules = F.coalesce("rules", F.array(F.lit("refused_parent")))
        reason = F.when(F.col("rules").isNull(), "parent").otherwise("self")
        # Keys only: each table's rows are read once more, to be written.
        refused[table] = materialize(spark, own.select(F.lit(table).alias("table_name"), "row_key", reason.alias("reason"), rules.alias("rules")), f"refused_{table}")
        same = F.col(key).eqNullSafe(F.col("row_key"))
        wh[table].join(refused[table], same, "left_anti").write.parquet(f"{out}/{table}")
        wh[table].join(refused[table].select("row_key", "reason", "rules"), same).drop("row_key").write.parquet(f"{out}/{REFUSED}/{table}")
    rows = [frame.select("table_name", "row_key", "reason") for frame in refused.values()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
