"""The staged export: what is refused, and that the accepted rows break no rule."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chanlake.operators import integrity
from chanlake.plans.export import stage_relational_export
from chanlake.reference_sql import reference_sql
from chanlake.sources.tables import read_warehouse_tables
from tests.compare import duckdb_views, spark_rows, sql_rows
from tests.conftest import data_root

PARENTS = {"playlists": ("channel_id", "channels"), "videos": ("playlist_id", "playlists"), "comments": ("video_id", "videos")}


def refused_sql() -> str:
    """The audits' own SQL, and the children of what they name."""
    steps = [f"own AS (SELECT table_name, row_key FROM ({reference_sql()['warehouse_integrity_report']}) UNION SELECT table_name, row_key FROM ({reference_sql()['int32_overflow_report']}))"]
    steps += ["r_channels AS (SELECT row_key, 'self' AS reason FROM own WHERE table_name = 'channels')"]
    for table, (parent_key, parent) in PARENTS.items():
        own = f"SELECT row_key FROM own WHERE table_name = '{table}'"
        key = f"{table[:-1]}_id"
        steps.append(f"r_{table} AS (SELECT row_key, 'self' AS reason FROM ({own}) UNION ALL SELECT {key}, 'parent' FROM wh_{table} WHERE {parent_key} IN (SELECT row_key FROM r_{parent}) AND {key} NOT IN ({own}))")
    return "WITH " + ", ".join(steps) + " " + " UNION ALL ".join(f"SELECT '{t}', row_key, reason FROM r_{t}" for t in ("channels", *PARENTS))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refused_and_accepted_rows(spark, folder, scratch):
    path = os.path.join(data_root(), folder)
    wh = read_warehouse_tables(spark, path)
    # One channel with a name that is too long, so that a whole chain is refused.
    longest = wh["playlists"].join(wh["videos"], "playlist_id").agg(F.max("channel_id")).first()[0]
    con = duckdb_views(path)
    con.execute(f"CREATE OR REPLACE TEMP VIEW wh_channels AS SELECT * REPLACE (CASE WHEN channel_id = '{longest}' THEN repeat('x', 256) ELSE channel_name END AS channel_name) FROM read_parquet('{path}/wh_channels.parquet')")
    wh["channels"] = wh["channels"].withColumn("channel_name", F.when(F.col("channel_id") == longest, F.repeat(F.lit("x"), 256)).otherwise(F.col("channel_name")))
    got = spark_rows(stage_relational_export(spark, wh, f"{scratch}/out"))
    assert sorted(got) == sorted(sql_rows(con, refused_sql())) and {r[2] for r in got} == {"self", "parent"}
    accepted = {t: spark.read.schema(f.schema).parquet(f"{scratch}/out/{t}") for t, f in wh.items()}
    assert integrity.warehouse_integrity_report(accepted).isEmpty() and integrity.int32_overflow_report(accepted).isEmpty()
    for table, frame in wh.items():
        assert accepted[table].count() + spark.read.parquet(f"{scratch}/out/refused/{table}").count() == frame.count()
