"""Where jobs put the tables they write.

Outputs go under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Each run takes a fresh sub-folder, so runs
never overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by all executors")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{shared_dir(spark)}/bondlens/{job}-{uuid.uuid4().hex}"


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows of df, written to a fresh folder and read back, so that later steps don't compute them again.

    Whatever was shuffled to compute them leaves the executors' disks at once.
    """
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, job)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(folder)
