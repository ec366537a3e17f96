"""The landing stream: topic messages into the day-partitioned raw table, exactly once per message."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.operators.landing import land_messages
from tripline.schemas import PARTITION_COLUMNS
from tripline.sources.bronze import start_bronze_stream
from tripline.sources.topic import read_topic_stream
from tripline.streaming.backfill import batch_appender


def start_ingest(
    spark: SparkSession,
    topic: str,
    table_path: str,
    checkpoint: str,
    trigger: str = "5 seconds",
    backend: str = "parquet",
    table_format: str = "parquet",
    max_per_trigger: int | None = None,
    **kafka_options: str,
) -> StreamingQuery:
    """Start landing ``topic`` into the table at ``table_path``.

    On the first run the stream starts at the earliest message; afterwards the checkpoint decides, so
    a restart neither loses nor repeats a message. ``trigger`` is a processing-time interval (the service
    default is a micro-batch every 5 seconds) or ``"available_now"`` for a run-once backfill.
    """
    stream = read_topic_stream(spark, topic, backend=backend, max_per_trigger=max_per_trigger, **kafka_options)
    return start_bronze_stream(land_messages(stream), table_path, checkpoint, trigger=trigger, fmt=table_format)


def drain(query: StreamingQuery) -> None:
    """Wait until ``query`` has processed everything available, then stop it.

    A run-once query stops by itself; an interval query is stopped after its input is drained. Stream
    failures are raised here.
    """
    try:
        if query.isActive:
            query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error


def ingest_until_idle(
    spark: SparkSession,
    topic: str,
    table_path: str,
    checkpoint: str,
    trigger: str = "5 seconds",
    **options,
) -> None:
    """Run the landing stream until everything now on ``topic`` is in the table, then stop."""
    query = start_ingest(spark, topic, table_path, checkpoint, trigger=trigger, **options)
    if trigger == "available_now":
        query.awaitTermination()
    drain(query)


def ingest_with_report(spark: SparkSession, topic: str, work: str, max_per_trigger: int | None = None) -> DataFrame:
    """Land everything now on ``topic`` into ``<work>/bronze`` and return one row per micro-batch.

    Each batch writes its own row while the stream runs, so the report covers any number of batches; a batch
    that runs again replaces its row. A batch is dealt over all cores, parsed once, and kept until its rows are both
    written and counted.
    """
    append = batch_appender(spark, f"{work}/bronze", "report")

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            began = time.monotonic()
            append(batch.hint("rebalance", *PARTITION_COLUMNS), batch_id)
            spent = time.monotonic() - began
            row = batch.agg(F.count(F.lit(1)).alias("input_rows")).select(
                F.lit(batch_id).cast("long").alias("batch_id"),
                "input_rows",
                (F.col("input_rows") / spent).alias("rows_per_second"),
                F.lit(int(spent * 1000)).cast("long").alias("trigger_ms"),
            )
            row.write.mode("overwrite").parquet(f"{work}/report/batch={batch_id}")
        finally:
            batch.unpersist()

    messages = read_topic_stream(spark, topic, max_per_trigger=max_per_trigger)
    stream = land_messages(messages.repartition(spark.sparkContext.defaultParallelism))
    query = stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{work}/checkpoint")
    query = query.trigger(availableNow=True).start()
    query.awaitTermination()
    drain(query)
    schema = "batch_id long, input_rows long, rows_per_second double, trigger_ms long, batch long"
    return spark.read.schema(schema).parquet(f"{work}/report").drop("batch")
