"""Folders of table versions, so rewrites (compaction, merges) become visible all at once.

Layout: ``<root>/v=<n>/`` holds version ``n`` of the table and ``<root>/_commits/v=<n>/`` marks it
committed. A version is written in full before its marker, and readers take the highest committed
version, so a reader never sees a half-written rewrite. Older versions stay for readers still using them.
With Delta installed the same jobs are ``OPTIMIZE`` and ``MERGE INTO``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version under ``root``, or None for a new table."""
    try:
        markers = spark.read.text(f"{root}/_commits")
    except AnalysisException:
        return None
    row = markers.agg(F.max("v").alias("v")).collect()[0]
    return None if row.v is None else int(row.v)


def read_version(spark: SparkSession, root: str, schema: StructType | None = None, version: int | None = None) -> DataFrame:
    """The committed table at ``root`` (its latest version unless ``version`` is given)."""
    v = latest_version(spark, root) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/v={v}")


def commit_version(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
) -> int:
    """Write ``df`` as the next version of the table at ``root`` and commit it; returns the version."""
    current = latest_version(spark, root)
    v = 0 if current is None else current + 1
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/v={v}")
    spark.createDataFrame([(str(v),)], "value string").coalesce(1).write.mode("error").text(f"{root}/_commits/v={v}")
    return v
