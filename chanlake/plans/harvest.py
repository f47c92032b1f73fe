"""Harvest job: requested channels and landed responses into the lake.

Reads the responses once, keeps the counted copy of every key, extracts and
types channel, playlist, video and comment records, and appends the kept records
to the lake by harvest, with the quarantine and its reasons.

Each extraction stage is written once to the shared checkpoint folder and
read back: the lake append, the quarantine and the summary all read the
stages, and none of them recomputes the JSON parsing. A harvest interrupted before
its commit leaves nothing that readers see, and can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake.operators.extract import (
    extract_channels,
    extract_comments,
    extract_videos,
    harvest_summary,
    kept_records,
    list_video_ids,
)
from chanlake.sources.lake import append_lake
from chanlake.sources.responses import counted_responses
from chanlake.sources.workspace import materialize


def run_harvest(
    spark: SparkSession,
    requests: DataFrame,
    responses: DataFrame,
    max_videos: int = 50,
    max_comments: int = 10,
) -> dict[str, DataFrame]:
    """Extraction of a table of requests, materialised in the checkpoint folder."""
    # Staged by resource kind: each parser below reads only its own bodies.
    counted = materialize(spark, counted_responses(responses), "responses", ["resource"])
    stages = {
        "channel_records": lambda: extract_channels(requests, counted),
        "video_ids": lambda: list_video_ids(requests, counted, max_videos),
    }
    done = {name: materialize(spark, make(), name) for name, make in stages.items()}
    done["video_records"] = materialize(spark, extract_videos(done["video_ids"], counted), "video_records")
    done["comment_records"] = materialize(
        spark, extract_comments(done["video_ids"], counted, max_comments), "comment_records"
    )
    return kept_records(requests, done)


def harvest_to_lake(
    spark: SparkSession,
    requests: DataFrame,
    responses: DataFrame,
    lake_root: str,
    max_videos: int = 50,
    max_comments: int = 10,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run the harvest and append it to the lake at ``lake_root``.

    Returns the per ``(harvest_id, channel_id, dataset)`` summary of records
    appended and quarantined, and the materialised extraction.
    """
    records = run_harvest(spark, requests, responses, max_videos, max_comments)
    append_lake(spark, records, lake_root)
    summary = harvest_summary(records, records["quarantine"])
    return summary, records

