"""Shared working folders for jobs that write.

Jobs that write the lake or the warehouse, or cut a long lineage, need a
folder every executor can reach. The cluster names one in
``spark.checkpoint.dir``; it is read from the session and used as the root
of a fresh, uniquely named folder per run. Only where the setting is absent
and Spark runs in local mode does a run fall back to a new local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for this session."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir()
    if not root and current:
        # Spark keeps checkpoints in a uniquely named folder under the root it was given.
        root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_SETTING} must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="chanlake-")
    if current is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/chanlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(
    spark: SparkSession, frame: DataFrame, name: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``frame`` once as Parquet under the shared folder and read it back.

    This cuts the lineage (a lost executor recomputes nothing before it) and,
    unlike an unpersisted RDD checkpoint, computes the frame only once. The
    read-back frame also gives the adaptive planner exact sizes. With
    ``partition_by``, later filters on those columns read only their folders.
    """
    path = f"{shared_root(spark)}/chanlake/stage-{uuid.uuid4().hex[:12]}-{name}"
    writer = frame.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(frame.schema).parquet(path).select(*frame.columns)


def dataset_exists(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Whether a dataset folder exists, asked through the reader (no job runs)."""
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False
