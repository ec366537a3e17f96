"""Input tables and the shared folder that jobs write their tables, topics and checkpoints into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``."""
    jsc_dir = spark.sparkContext.getCheckpointDir()
    if jsc_dir:
        return jsc_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
        "to a folder every executor can reach"
    )


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run of ``job``.

    Streams keep their table and checkpoint together in it; a new checkpoint over an old table would
    silently skip batch ids already in the table's log, so every run takes a new folder.
    """
    return f"{checkpoint_root(spark)}/tripline/{job}-{uuid.uuid4().hex[:12]}"
