"""The shared folder for written intermediates, and lineage cuts into it."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder the cluster names in ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a fresh local folder, since
    there every task sees the same disk; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # The setting itself can't change in a running session.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stayframe-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's outputs."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and continue from the stored rows.

    Used for small intermediates that several branches of a plan read (the
    cohort, the diagnosis dictionary): they are computed once, later size checks
    read stored rows, Spark plans joins from the real file sizes, and a lost
    executor does not replay their lineage. A plain ``checkpoint()`` of an
    uncached plan would compute it twice (once to count, once to save).
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` from stored rows, as :func:`materialize` does, until the block ends.

    For intermediates that grow with the events. The folder is new and made here, and
    goes again afterwards, so results that outlive the block must not read it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
