"""Shared working storage: lineage cuts and fresh output folders.

Jobs that must not be recomputed differently after a lost executor (ranks
from a sampled range partitioning, iteratively refined centres) cut their
lineage with a reliable checkpoint in the folder that the cluster names in
`spark.checkpoint.dir`.  That folder is shared by every executor, unlike a
machine-local temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which all executors share.

    Where the setting is absent, a single-process local session gets a new
    temporary folder; on a cluster, where no such folder would be shared, this
    is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder that all executors share")
    return _local_folder(spark.sparkContext.applicationId)


@lru_cache
def _local_folder(application: str) -> str:
    """One temporary folder for each local session of this process."""
    return tempfile.mkdtemp(prefix=f"quillmap-{application}-")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage."""
    sc = df.sparkSession.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's output, under the shared folder.

    The folder does not exist yet; writers create it, so writing to it never
    replaces anything that was there before.
    """
    return os.path.join(shared_folder(spark), "quillmap-output", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a Parquet table in the shared folder and return that table.

    The result has no lineage left, so a lost executor costs a read and not a
    recomputation, and columns that a later step leaves out are not read.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
