"""Reading the input tables of a data folder with their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
the harvest requests and landed responses, the lake datasets
(``lake_channels``, ``lake_videos``, ``lake_comments``) and the warehouse
tables (``wh_channels``, ``wh_playlists``, ``wh_videos``, ``wh_comments``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake import schemas

DECLARED = {
    "harvest_requests": schemas.REQUESTS,
    "api_responses": schemas.RESPONSES,
    "lake_channels": schemas.LAKE_CHANNELS,
    "lake_videos": schemas.LAKE_VIDEOS,
    "lake_comments": schemas.LAKE_COMMENTS,
    "wh_channels": schemas.WH_CHANNELS,
    "wh_playlists": schemas.WH_PLAYLISTS,
    "wh_videos": schemas.WH_VIDEOS,
    "wh_comments": schemas.WH_COMMENTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, read with its declared schema (no inference)."""
    schema = DECLARED[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())


def read_lake_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three lake datasets of a data folder, by dataset name."""
    return {d: read_table(spark, folder, f"lake_{d}") for d in schemas.LAKE}


def read_warehouse_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four warehouse tables of a data folder, by table name."""
    return {t: read_table(spark, folder, f"wh_{t}") for t in schemas.WAREHOUSE}
