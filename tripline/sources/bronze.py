"""The raw trip table: append-only, partitioned by ingestion year, month and day.

The default backend is Spark's Parquet file sink, whose ``_spark_metadata`` log makes streaming appends
exactly-once; read it at its root so readers only see committed files. ``fmt="delta"`` writes a Delta
table when the Delta connector is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripline.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, PARTITION_COLUMNS


def read_bronze(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The committed rows of the table at ``path``, in the table's column order."""
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.schema(BRONZE_SCHEMA)
    return reader.load(path).select(*BRONZE_COLUMNS)


def write_bronze(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet") -> None:
    """Batch write of landed rows, partitioned by day. Tasks sort locally by the partition columns; rows
    are not shuffled by date, since live data has one date and would go to one task."""
    df.select(*BRONZE_COLUMNS).write.format(fmt).mode(mode).partitionBy(*PARTITION_COLUMNS).save(path)


def start_bronze_stream(
    landed: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "5 seconds",
    fmt: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending a stream of landed rows to the table at ``path``.

    ``trigger`` is a processing-time interval such as ``"5 seconds"``, or ``"available_now"`` to process
    everything available and stop. The checkpoint records offsets and commits so a restart resumes
    where the last committed batch ended.
    """
    writer = (
        landed.select(*BRONZE_COLUMNS)
        .writeStream.format(fmt)
        .outputMode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    return writer.start(path)
