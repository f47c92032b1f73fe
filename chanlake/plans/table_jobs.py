"""Every job of the library as a function of a session and a data folder.

Each function reads the input tables it needs from ``tables_dir`` (see
:mod:`chanlake.sources.tables`), runs one job and returns its result as a
DataFrame. Jobs that write (the lake, the warehouse, answer folders, a
relational copy) write to a fresh folder under the shared checkpoint folder
and return what they read back, so they never touch the input tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.operators import audiences, daily_counters, extract, integrity, lake_history, normalize, questions, shaping
from chanlake.plans import answers, export, harvest, load, metadata_history, upkeep
from chanlake.sources import jdbc, lake as lake_store, warehouse as wh_store
from chanlake.sources.responses import counted_responses, read_responses as scan_shapes
from chanlake.sources.tables import read_lake_tables, read_table, read_warehouse_tables
from chanlake.sources.workspace import materialize, new_run_folder


def _inputs(spark: SparkSession, tables_dir: str, staged: bool = True) -> tuple[DataFrame, DataFrame]:
    """Requests and counted responses.

    Jobs that parse several resource kinds get the counted copies staged by
    kind, so the raw responses are scanned and aggregated once; jobs that
    parse one kind read them directly, with the kind filter pushed below the
    aggregation.
    """
    requests = read_table(spark, tables_dir, "harvest_requests")
    counted = counted_responses(read_table(spark, tables_dir, "api_responses"))
    if staged:
        counted = materialize(spark, counted, "responses", ["resource"])
    return requests, counted


# --- lake history -----------------------------------------------------------


def latest_video_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = read_lake_tables(spark, tables_dir)
    return lake_history.latest_video_snapshot(lake["channels"], lake["videos"])


def latest_channel_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_history.latest_channel_snapshot(read_table(spark, tables_dir, "lake_channels"))


def video_counter_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = read_lake_tables(spark, tables_dir)
    return lake_history.video_counter_growth(lake["channels"], lake["videos"])


def channel_counter_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_history.channel_counter_growth(read_table(spark, tables_dir, "lake_channels"))


def lake_harvest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_history.lake_harvest_summary(read_lake_tables(spark, tables_dir))


def tag_video_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_history.tag_video_counts(read_table(spark, tables_dir, "lake_videos"))


def approx_distinct_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_history.approx_distinct_commenters(read_table(spark, tables_dir, "lake_comments"))


def daily_channel_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_counters.daily_channel_counters(read_table(spark, tables_dir, "lake_channels"))


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audiences.audience_overlap(spark, read_table(spark, tables_dir, "lake_comments"))


def build_metadata_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "metadata-history")
    return metadata_history.build_metadata_history(spark, read_lake_tables(spark, tables_dir), folder)


# --- warehouse audits and views ----------------------------------------------


def warehouse_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.warehouse_integrity_report(read_warehouse_tables(spark, tables_dir))


def int32_overflow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.int32_overflow_report(read_warehouse_tables(spark, tables_dir))


def stored_comments_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.stored_comments_by_video(read_warehouse_tables(spark, tables_dir))


def video_count_by_folded_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.video_count_by_folded_name(read_warehouse_tables(spark, tables_dir))


def approx_median_duration_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.approx_median_duration_by_channel(read_warehouse_tables(spark, tables_dir))


# --- the ten questions -----------------------------------------------------


def video_channel_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.video_channel_names(read_warehouse_tables(spark, tables_dir))


def video_count_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.video_count_by_channel(read_warehouse_tables(spark, tables_dir))


def top_viewed_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.top_viewed_videos(read_warehouse_tables(spark, tables_dir))


def comment_count_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.comment_count_by_video(read_warehouse_tables(spark, tables_dir))


def most_liked_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.most_liked_per_channel(read_warehouse_tables(spark, tables_dir))


def likes_dislikes_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.likes_dislikes_by_video(read_warehouse_tables(spark, tables_dir))


def views_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.views_by_channel(read_warehouse_tables(spark, tables_dir))


def videos_published_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.videos_published_in_year(read_warehouse_tables(spark, tables_dir))


def avg_duration_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.avg_duration_by_channel(read_warehouse_tables(spark, tables_dir))


def most_commented_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.most_commented_per_channel(read_warehouse_tables(spark, tables_dir))


def ask_question(spark: SparkSession, tables_dir: str, title: str = questions.TITLES["most_liked_per_channel"]) -> DataFrame:
    return answers.ask_question(read_warehouse_tables(spark, tables_dir), title)


def answer_all_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "answers")
    return answers.answer_all_questions(spark, read_warehouse_tables(spark, tables_dir), out)


# --- responses and normalisation ---------------------------------------------


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_shapes(read_table(spark, tables_dir, "api_responses"))


def normalize_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_counts(_inputs(spark, tables_dir, staged=False)[1])


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_timestamps(_inputs(spark, tables_dir)[1])


def normalize_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_durations(_inputs(spark, tables_dir, staged=False)[1])


def fill_optional_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.fill_optional_fields(_inputs(spark, tables_dir)[1])


# --- extraction and the harvest -----------------------------------------------


def first_playlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.first_playlist(*_inputs(spark, tables_dir))


def extract_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_channels(*_inputs(spark, tables_dir))


def list_video_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.list_video_ids(*_inputs(spark, tables_dir, staged=False))


def extract_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = _inputs(spark, tables_dir)
    return extract.extract_videos(extract.list_video_ids(requests, responses), responses)


def extract_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = _inputs(spark, tables_dir)
    return extract.extract_comments(extract.list_video_ids(requests, responses), responses)


def harvest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = _inputs(spark, tables_dir)
    return extract.harvest(requests, responses)["quarantine"]


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = _inputs(spark, tables_dir)
    return extract.quarantine_reasons(extract.harvest(requests, responses)["quarantine"])


def harvest_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "harvest")
    requests = read_table(spark, tables_dir, "harvest_requests")
    responses = read_table(spark, tables_dir, "api_responses")
    summary, _ = harvest.harvest_to_lake(spark, requests, responses, f"{root}/lake")
    return summary


def append_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "append-lake")
    lake_root = f"{root}/lake"
    lake_store.seed_lake(spark, read_lake_tables(spark, tables_dir), lake_root)
    requests = read_table(spark, tables_dir, "harvest_requests")
    responses = read_table(spark, tables_dir, "api_responses")
    records = harvest.run_harvest(spark, requests, responses)
    lake_store.append_lake(spark, records, lake_root)
    stored = lake_store.read_lake(spark, lake_root)
    return lake_store.lake_summary(stored).select("dataset", "harvest_id", "row_count")


def read_lake(spark: SparkSession, tables_dir: str, harvest_id: str | None = None) -> DataFrame:
    root = new_run_folder(spark, "read-lake")
    lake_store.seed_lake(spark, read_lake_tables(spark, tables_dir), f"{root}/lake")
    return lake_store.lake_summary(lake_store.read_lake(spark, f"{root}/lake", harvest_id))


# --- warehouse shaping, checks and the load -----------------------------------


def _batch(spark: SparkSession, tables_dir: str) -> tuple[dict, dict, dict]:
    lake = read_lake_tables(spark, tables_dir)
    return lake, shaping.batch_tables(lake), read_warehouse_tables(spark, tables_dir)


def to_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shaping.to_channels(read_table(spark, tables_dir, "lake_channels"))


def to_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shaping.to_playlists(read_table(spark, tables_dir, "lake_channels"))


def to_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = read_lake_tables(spark, tables_dir)
    return shaping.to_videos(lake["videos"], shaping.to_playlists(lake["channels"]))


def to_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shaping.to_comments(read_table(spark, tables_dir, "lake_comments"))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, batch, wh = _batch(spark, tables_dir)
    return integrity.check_primary_keys(batch, wh)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, batch, wh = _batch(spark, tables_dir)
    return integrity.check_foreign_keys(batch, wh)


def check_column_limits(spark: SparkSession, tables_dir: str, int32: bool = False) -> DataFrame:
    _, batch, _ = _batch(spark, tables_dir)
    return integrity.check_column_limits(batch, int32)


def load_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake, batch, wh = _batch(spark, tables_dir)
    return integrity.load_channels(lake, batch, wh)


def load_violations_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake, batch, wh = _batch(spark, tables_dir)
    _, violations = load.ordered_decisions(spark, lake["channels"], batch, wh)
    return load.violations_by_rule(violations)


def _seeded_warehouse(spark: SparkSession, tables_dir: str, name: str) -> str:
    root = f"{new_run_folder(spark, name)}/warehouse"
    wh_store.seed_warehouse(spark, read_warehouse_tables(spark, tables_dir), root)
    return root


def load_lake_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _seeded_warehouse(spark, tables_dir, "load")
    return load.load_lake_to_warehouse(spark, read_lake_tables(spark, tables_dir), root)


def write_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _seeded_warehouse(spark, tables_dir, "write-warehouse")
    before = materialize(spark, wh_store.table_counts(wh_store.read_warehouse(spark, root)), "rows_before")
    decisions = load.load_lake_to_warehouse(spark, read_lake_tables(spark, tables_dir), root)
    after = wh_store.table_counts(wh_store.read_warehouse(spark, root))
    appended = accepted_row_counts(spark, tables_dir, decisions)
    names = spark.createDataFrame([(t,) for t in schemas.WAREHOUSE], "table_name string")
    return (
        names.join(before.withColumnRenamed("rows", "rows_before"), "table_name", "left")
        .join(appended, "table_name", "left")
        .join(after.withColumnRenamed("rows", "rows_after"), "table_name", "left")
        .select(
            "table_name",
            F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
            F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"),
            F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        )
    )


def accepted_row_counts(spark: SparkSession, tables_dir: str, decisions: DataFrame) -> DataFrame:
    """Rows per table that the load's decisions accepted."""
    batch = shaping.batch_tables(read_lake_tables(spark, tables_dir))
    rows = load.accepted_rows(batch, decisions)
    return reduce(
        lambda a, b: a.unionByName(b),
        [rows[t].select(F.lit(t).alias("table_name")) for t in schemas.WAREHOUSE],
    ).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_appended"))


def harvest_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "harvest-and-load")
    lake_root, wh_root = f"{root}/lake", f"{root}/warehouse"
    lake_store.seed_lake(spark, read_lake_tables(spark, tables_dir), lake_root)
    wh_store.seed_warehouse(spark, read_warehouse_tables(spark, tables_dir), wh_root)
    requests = read_table(spark, tables_dir, "harvest_requests")
    responses = read_table(spark, tables_dir, "api_responses")
    return load.harvest_and_load(spark, requests, responses, lake_root, wh_root)


# --- upkeep ----------------------------------------------------------------------


def _stored_copies(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """A lake and a warehouse of their own, filled from the folder's tables."""
    root = new_run_folder(spark, name)
    lake_store.seed_lake(spark, read_lake_tables(spark, tables_dir), f"{root}/lake")
    wh_store.seed_warehouse(spark, read_warehouse_tables(spark, tables_dir), f"{root}/warehouse")
    return f"{root}/lake", f"{root}/warehouse"


def plan_api_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = (read_table(spark, tables_dir, t) for t in ("harvest_requests", "api_responses"))
    return upkeep.plan_api_calls(spark, requests, responses)


def harvest_late_channels(spark: SparkSession, tables_dir: str, first_pass_hours: int = 1) -> DataFrame:
    requests, responses = (read_table(spark, tables_dir, t) for t in ("harvest_requests", "api_responses"))
    return upkeep.harvest_late_channels(spark, requests, responses, *_stored_copies(spark, tables_dir, "late-channels"), first_pass_hours)


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep.refresh_warehouse(spark, read_lake_tables(spark, tables_dir), _seeded_warehouse(spark, tables_dir, "refresh"))


def purge_removed_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep.purge_removed_videos(spark, read_table(spark, tables_dir, "api_responses"), *_stored_copies(spark, tables_dir, "purge"))


def compact_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake_root = f"{new_run_folder(spark, 'compact')}/lake"
    lake_store.seed_lake(spark, read_lake_tables(spark, tables_dir), lake_root)
    return upkeep.compact_lake(spark, lake_root, read_warehouse_tables(spark, tables_dir))


# --- relational copy ------------------------------------------------------------


def _embedded_database() -> tuple[str, dict[str, str]]:
    """An in-memory database inside this Spark process (local mode only)."""
    url = f"jdbc:derby:memory:chanlake_{uuid.uuid4().hex[:12]};create=true"
    return url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def export_warehouse_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    url, props = _embedded_database()
    jdbc.validated_export(spark, read_warehouse_tables(spark, tables_dir), url, props)
    return jdbc.jdbc_summary(jdbc.read_jdbc(spark, url, props)).select("table_name", "row_count")


def stage_relational_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.stage_relational_export(spark, read_warehouse_tables(spark, tables_dir), new_run_folder(spark, "relational-export"))


def read_warehouse_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    url, props = _embedded_database()
    jdbc.write_jdbc(read_warehouse_tables(spark, tables_dir), url, props)
    return jdbc.jdbc_summary(jdbc.read_jdbc(spark, url, props))


def import_mysql_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The import, from an embedded database that stands in for the server."""
    url, props = _embedded_database()
    jdbc.write_jdbc(read_warehouse_tables(spark, tables_dir), url, props)
    return jdbc.import_warehouse(spark, url, props, f"{new_run_folder(spark, 'import')}/warehouse")
