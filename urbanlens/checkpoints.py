"""Materialising a table in the folder that all machines of a cluster share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``.

    A session without it gets a temporary folder if it runs on this machine alone.
    On a cluster that is an error, since the executors couldn't read such a folder.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not named and context.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="urbanlens-"))
    return named or context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Run ``df`` once and cut its lineage with a checkpoint in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
