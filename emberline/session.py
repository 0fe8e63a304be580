"""Session-level helpers: reading tables and locating a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that jobs may write tables and checkpoints into.

    It is the session's ``spark.checkpoint.dir``, which a cluster points at a
    file system every executor can reach.  Only a local-mode session without
    that setting gets a folder of its own, created here and recorded in the
    session so later calls reuse it.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder "
            "(HDFS, object store) that all executors can reach"
        )
    import tempfile

    base = tempfile.mkdtemp(prefix="emberline-")
    spark.conf.set(CHECKPOINT_DIR_KEY, base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/emberline/{job}-{uuid.uuid4().hex[:12]}"
