"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from chanlake.plans import table_jobs
from chanlake.reference_sql import reference_sql
from tests.compare import duckdb_views, multiset_difference, spark_rows, sql_rows
from tests.conftest import data_root

ORDERED = {"top_viewed_videos"}
FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def views():
    cache = {}

    def get(folder: str):
        if folder not in cache:
            cache[folder] = duckdb_views(os.path.join(data_root(), folder))
        return cache[folder]

    return get


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, views, folder, name):
    path = os.path.join(data_root(), folder)
    got = spark_rows(getattr(table_jobs, name)(spark, path))
    want = sql_rows(views(folder), reference_sql()[name])
    if name in ORDERED:
        assert got == want
    only_spark, only_sql = multiset_difference(got, want)
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])
