"""Materialising an intermediate result that a job reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripline.sources.tables import scratch_dir


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` as a Parquet table under the session's checkpoint folder and continue from it.

    Jobs that read one derived result several times (a join back to its own aggregate, counts and
    ranks over the same rows, model training passes) would otherwise recompute it, scans and shuffles
    included, once per use. The written table is computed once, stored compressed and columnar, gives
    the optimizer real sizes, and cuts the lineage, so a lost executor is recovered from the table
    rather than from the input.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
