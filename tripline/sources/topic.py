"""Message topics.

A topic is either a Kafka topic (``backend="kafka"``, needs the Kafka connector) or a folder of Parquet
files with the columns a Kafka source presents (``backend="parquet"``, the default), one sub-folder per
write. The Parquet backend keeps record times and supports replay from a checkpoint through Spark's
file stream source; it has no broker offsets or retention, so ``partition`` is the writing task and
``offset`` a unique id within a write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.schemas import TOPIC_SCHEMA


def _file_source_path(path: str) -> str:
    """A single Parquet file becomes a glob matching only itself; the file stream source would otherwise
    take the file as its base folder and fail."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(".parquet") and not any(ch in name for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, location: str, backend: str = "parquet", **kafka_options: str) -> DataFrame:
    """Everything now on the topic, as a batch DataFrame with the Kafka source columns."""
    if backend == "kafka":
        reader = spark.read.format("kafka").option("subscribe", location).option("startingOffsets", "earliest")
        return reader.options(**kafka_options).load()
    return spark.read.schema(TOPIC_SCHEMA).parquet(location).select(*TOPIC_SCHEMA.fieldNames())


def read_topic_stream(
    spark: SparkSession,
    location: str,
    backend: str = "parquet",
    max_per_trigger: int | None = None,
    **kafka_options: str,
) -> DataFrame:
    """The topic as a stream, from the earliest message on the first run and from the checkpoint after.

    ``max_per_trigger`` caps a micro-batch (files for Parquet, offsets for Kafka).
    """
    if backend == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", location)
            .option("startingOffsets", "earliest")
            .options(**kafka_options)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(_file_source_path(location)).select(*TOPIC_SCHEMA.fieldNames())


def publish(
    messages: DataFrame,
    location: str,
    topic: str,
    backend: str = "parquet",
    **kafka_options: str,
) -> int:
    """Append one keyless message per row of ``messages`` (a BINARY ``value`` column) and return how many
    were written.

    With the Parquet backend each write goes to its own ``publish_id=<id>`` folder of the topic, so the
    count reads back only that write's files (a count from Parquet footers) instead of scanning the
    input twice or listing the whole topic. Readers of the topic see the folders as one table. With
    Kafka the input is counted before it is sent. A failed write raises; delivery is at least once,
    with no order across partitions.
    """
    if backend == "kafka":
        sent = messages.count()
        (
            messages.select(F.lit(None).cast("binary").alias("key"), "value")
            .write.format("kafka")
            .option("topic", topic)
            .options(**kafka_options)
            .save()
        )
        return int(sent)
    target = f"{location.rstrip('/')}/publish_id={uuid.uuid4().hex}"
    stamped = messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    stamped.write.mode("error").parquet(target)
    return messages.sparkSession.read.schema(TOPIC_SCHEMA).parquet(target).count()
