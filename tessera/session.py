"""Session-level helpers: table paths, the shared checkpoint folder, size checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or ``setCheckpointDir``).
    Only in local mode, when neither is set, a fresh folder is created so
    that single-machine runs work; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, run-specific folder name for ``job`` under the shared checkpoint folder.

    Nothing exists there yet; jobs write their tables into it and never
    replace anything they did not write in the same run.
    """
    return f"{shared_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"

