"""Where jobs keep the tables and checkpoints they write.

Stored tables, staging tables and stream checkpoints must live on storage
that every executor and a restarted driver can reach. Jobs therefore place
them under the cluster's checkpoint folder (``spark.checkpoint.dir``), which
also serves ``DataFrame.checkpoint()`` for cutting long lineages. A folder
is only chosen here when the session has none, as in local runs and tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = local_folder(sc.master)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def local_folder(master: str) -> str:
    """A new temporary folder, for a session whose driver and executors share one machine."""
    if not re.fullmatch(r"local(\[[^-]*\])?", master):
        raise ValueError(f"spark.checkpoint.dir is not set: a session on {master} needs a folder that all machines share")
    return tempfile.mkdtemp(prefix="wayside-checkpoints-")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of job ``name`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wayside/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over every core when its scan yields fewer partitions than cores.

    A small table stored as one file with one row group is scanned by one
    task, which leaves costly per-row work (parsing JSON text) on a single
    core. Tables with at least as many splits as cores, the usual case for
    large inputs, are returned unchanged, so this adds no shuffle at scale.
    ``df`` must come straight from a scan: counting the partitions behind a
    shuffle would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
