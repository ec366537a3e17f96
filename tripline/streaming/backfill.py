"""Run-once landing into a table that already exists and was not written by this stream.

Spark's file sink keeps its own commit log in the table folder; readers then ignore files the log does
not list, and a new checkpoint over a logged table skips batch ids already in it. A table loaded by
earlier batch jobs therefore takes the stream through ``foreachBatch`` with plain batch appends instead:

* Delta tables get exactly-once appends from ``txnAppId``/``txnVersion``;
* Parquet tables get them from :func:`tripline.sources.changes.append_once`, which names each batch's files once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tripline.operators.landing import land_messages
from tripline.schemas import BRONZE_COLUMNS, PARTITION_COLUMNS
from tripline.sources.changes import append_once
from tripline.sources.topic import read_topic_stream


def batch_appender(spark: SparkSession, table_path: str, app_id: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function appending each micro-batch to the partitioned table once."""

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*BRONZE_COLUMNS)
        if fmt == "parquet":
            append_once(rows, table_path, f"{app_id}-{batch_id}", PARTITION_COLUMNS)
            return
        writer = rows.write.format(fmt).mode("append").partitionBy(*PARTITION_COLUMNS)
        writer.option("txnAppId", app_id).option("txnVersion", str(batch_id)).save(table_path)

    return append


def backfill_until_done(
    spark: SparkSession,
    topic: str,
    table_path: str,
    checkpoint: str,
    backend: str = "parquet",
    table_format: str = "parquet",
    **kafka_options: str,
) -> None:
    """Land everything now on ``topic`` into the existing table at ``table_path`` and stop."""
    app_id = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]
    landed = land_messages(read_topic_stream(spark, topic, backend=backend, **kafka_options))
    query = (
        landed.writeStream.foreachBatch(batch_appender(spark, table_path, app_id, table_format))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
