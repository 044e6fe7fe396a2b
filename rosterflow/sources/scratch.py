"""Shared working folders.

Job output that has no caller-given home goes under the folder the cluster
names in ``spark.checkpoint.dir``: it is reachable from every executor and
from the driver, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{shared_root(spark)}/rosterflow/{name}-{uuid.uuid4().hex}"


def ensure_checkpoints(spark: SparkSession) -> None:
    """Let ``checkpoint`` write to the cluster's shared folder.

    A local session without one gets a temporary folder, as all its tasks run on
    this machine. On a cluster that is an error: executors would not see it.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        local = context.master.split("[")[0] == "local"
        if local and not spark.conf.get(CHECKPOINT_DIR_KEY, None):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoint-"))
        else:
            context.setCheckpointDir(shared_root(spark))


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder from ``new_shared_folder`` once its rows are no longer needed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The rows written once to a new shared folder and read from there; the folder goes at the end.

    Unlike a cache on the executors, the rows survive a lost executor and
    cannot change while a job reads them several times.
    """
    spark = df.sparkSession
    folder = new_shared_folder(spark, name)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        remove_folder(spark, folder)
