"""Shared working folder for exports, staging and lineage cuts.

Jobs that need a place to write (exports made by the ready-made jobs,
staged versions of a report, stream checkpoints) use a fresh folder below the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.  Nothing
here falls back to a machine-local folder: on a cluster every executor must see
the same path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceNotSet(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotSet(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared root."""
    return f"{shared_root(spark)}/rxkit/{name}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared working folder and read it back.

    Cuts the lineage, so later steps neither repeat the work nor depend on the
    executors that did it.
    """
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
