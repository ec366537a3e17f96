"""Streaming monitors over the topic: windowed counts, deduplication, running company totals, taxi
sessions and day counts with a late-data cut-off.

Counts and sessions live in their tables, not in the stream's state. Each micro-batch is summed up first; what it adds is
then merged into the days it touches, so a message may come at any time and the table is right after every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tripline.functions import company_key, read_double
from tripline.functions.payloads import utc_date
from tripline.operators.landing import land_messages
from tripline.operators.materialize import materialize
from tripline.sources.changes import KeptTable, in_partitions
from tripline.sources.tables import scratch_dir
from tripline.sources.topic import read_topic_stream

EVENT_TIME = "kafka_record_timestamp"
TRIP_SEEN = "trip_id string, timestamp timestamp"
#: From a table's rows and a batch of landed messages to the partitions that change and all their rows from now on.
BatchMerge = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def _run_once(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def _follow(topic: str, checkpoint: str, table: KeptTable, merge: BatchMerge, spark: SparkSession, max_per_trigger: int | None) -> DataFrame:
    """Run everything new on ``topic`` through ``merge`` (the change that a batch of landed messages makes to the table),
    then return the table. A later call with the same checkpoint goes on from there."""
    table.ensure(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.replace(spark, f"batch-{batch_id}", lambda: merge(table.read(spark), batch))

    landed = land_messages(read_topic_stream(spark, topic, max_per_trigger=max_per_trigger))
    _run_once(landed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return table.read(spark)


def _add_counts(table: DataFrame, counts: DataFrame, keys: list[str], day: str) -> tuple[DataFrame, DataFrame]:
    """The days of new ``counts`` and those days' rows with the new counts added."""
    counts = materialize(counts, "new_counts")
    both = in_partitions(table, day, counts).unionByName(counts)
    return counts.select(day), both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in keys])


# ---------------------------------------------------------------- tumbling windows


def window_counts(landed: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Messages and messages with a trip id per tumbling window of record time."""
    grouped = landed.groupBy(F.window(EVENT_TIME, width).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("trip_id").alias("trips")
    )
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "trips")


def counted_windows(spark: SparkSession, topic: str, work: str, max_per_trigger: int | None = None) -> DataFrame:
    """Stream ``topic`` into the table of window counts under ``work``, which also holds the checkpoint."""
    schema = "window_start timestamp, window_end timestamp, messages bigint, trips bigint, day date"
    table = KeptTable(f"{work}/windows", schema, by="day", key="messages", spread=("window_start",))

    def merge(known: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        counts = window_counts(batch).withColumn("day", utc_date("window_start"))
        return _add_counts(known, counts, ["window_start", "window_end", "day"], "day")

    return _follow(topic, f"{work}/checkpoint", table, merge, spark, max_per_trigger).drop("day")


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of per-15-minute message and trip counts. A message that comes late corrects its
    window."""
    return counted_windows(spark, f"{data_dir}/topic_log.parquet", scratch_dir(spark, "window_counts"))


# ---------------------------------------------------------------- deduplication


def insert_new_trips(batch: DataFrame, table: str) -> None:
    """Append one row (trip_id, timestamp) per trip id of ``batch`` that the table does not hold yet. The same
    batch again adds nothing."""
    known = batch.sparkSession.read.schema(TRIP_SEEN).parquet(table).select("trip_id")
    firsts = batch.groupBy("trip_id").agg(F.min("timestamp").alias("timestamp"))
    firsts.join(known, "trip_id", "left_anti").write.mode("append").parquet(table)


def dedup_trips(spark: SparkSession, topic: str, work: str, max_per_trigger: int | None = None) -> DataFrame:
    """Stream ``topic`` into a table that holds each trip id once, with the record time of the kept message.

    What was seen is the table itself, so the stream keeps no state, and a trip may be published again after any
    time. ``work`` holds the table and the stream's checkpoint; a later call with it goes on from there.
    """
    table = f"{work}/table"
    spark.createDataFrame([], TRIP_SEEN).write.mode("append").parquet(table)
    landed = land_messages(read_topic_stream(spark, topic, max_per_trigger=max_per_trigger))
    seen = landed.where(F.col("trip_id").isNotNull()).select("trip_id", F.col(EVENT_TIME).alias("timestamp"))
    _run_once(
        seen.writeStream.foreachBatch(lambda batch, _: insert_new_trips(batch, table))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.schema(TRIP_SEEN).parquet(table)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each trip id once, however often and however far apart it is published."""
    return dedup_trips(spark, f"{data_dir}/topic_log.parquet", scratch_dir(spark, "dedup_trips"))


# ---------------------------------------------------------------- running totals


def company_totals(landed: DataFrame) -> DataFrame:
    """Messages and revenue per folded company name (NULL names are one group)."""
    rows = landed.where(F.col("trip_id").isNotNull())
    return rows.groupBy(company_key().alias("company")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(read_double("trip_total")).alias("revenue")
    )


def stream_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per company, updated every micro-batch. Each batch appends the companies whose
    totals changed, tagged with the batch id; the current totals are the latest row per company."""
    work = scratch_dir(spark, "company_totals")
    changes = f"{work}/changes"
    landed = land_messages(read_topic_stream(spark, f"{data_dir}/topic_log.parquet"))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(changes)

    query = (
        company_totals(landed)
        .writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_once(query)
    return current_totals(spark.read.parquet(changes))


def current_totals(changes: DataFrame) -> DataFrame:
    """Latest totals per company from the appended per-batch updates."""
    latest = changes.groupBy("company").agg(F.max(F.struct("batch_id", "messages", "revenue")).alias("t"))
    return latest.select("company", F.col("t.messages").alias("messages"), F.col("t.revenue").alias("revenue"))


# ---------------------------------------------------------------- sessions


def _pieces(events: DataFrame, gap: Column) -> DataFrame:
    """Sessions within each hour of a taxi. No task sorts more than one hour of it."""
    w = Window.partitionBy("taxi_id", "hour").orderBy("ts")
    since = F.lag("ts").over(w) + gap
    runs = events.withColumn("hour", F.date_trunc("hour", "ts")).withColumn("new", (since.isNull() | (F.col("ts") >= since)).cast("int"))
    return runs.withColumn("run", F.sum("new").over(w)).groupBy("taxi_id", "hour", "run").agg(
        F.min("ts").alias("session_start"), (F.max("ts") + gap).alias("session_end"), F.count(F.lit(1)).alias("messages")
    ).drop("hour", "run")


def _joined(pieces: DataFrame) -> DataFrame:
    """Join a taxi's pieces that reach each other. ``absorbed`` lists the starts of those marked ``known``; ``changed`` is
    true when any piece was not. A taxi has a few pieces an hour, however many messages it sends."""
    w = Window.partitionBy("taxi_id").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = pieces.withColumn("new", (reach.isNull() | (F.col("session_start") >= reach)).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("taxi_id", "run").agg(
        F.collect_list(F.when(F.col("known"), F.col("session_start"))).alias("absorbed"),
        F.max(~F.col("known")).alias("changed"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
    ).drop("run")


def sessionize(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per taxi of messages (taxi_id, ts): each comes less than ``gap_minutes`` after the one before."""
    pieces = _pieces(events, F.expr(f"INTERVAL {gap_minutes} MINUTES")).withColumn("known", F.lit(False))
    return _joined(pieces).select("taxi_id", "session_start", "session_end", "messages")


def taxi_sessions(spark: SparkSession, topic: str, work: str, gap_minutes: int = 30, max_per_trigger: int | None = None) -> DataFrame:
    """Stream ``topic`` into the table of taxi sessions under ``work``, which also holds the checkpoint.

    A batch's messages extend the sessions of their taxis, join them or open new ones; only the days on which a changed
    session starts or started are written again.
    """
    schema = "taxi_id string, session_start timestamp, session_end timestamp, messages bigint, day date"
    table = KeptTable(f"{work}/sessions", schema, by="day", key="messages", spread=("taxi_id",))

    def merge(known: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        events = batch.where("taxi_id <> ''").select("taxi_id", F.col(EVENT_TIME).alias("ts"))
        fresh = materialize(_pieces(events, F.expr(f"INTERVAL {gap_minutes} MINUTES")), "session_pieces")
        same_taxis = known.drop("day").join(fresh.select("taxi_id").distinct(), "taxi_id", "left_semi")
        both = same_taxis.withColumn("known", F.lit(True)).unionByName(fresh.withColumn("known", F.lit(False)))
        changed = materialize(_joined(both).where("changed").withColumn("day", utc_date("session_start")), "changed_sessions")
        gone = changed.select("taxi_id", F.explode("absorbed").alias("session_start"))
        days = changed.select("day").unionByName(gone.select(utc_date("session_start").alias("day")))
        rest = in_partitions(known, "day", days).join(gone, ["taxi_id", "session_start"], "left_anti")
        return days, rest.unionByName(changed.select(*known.columns))

    return _follow(topic, f"{work}/checkpoint", table, merge, spark, max_per_trigger).drop("day")


def stream_taxi_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of taxi sessions: bursts of messages with at least 30 minutes of silence between."""
    return taxi_sessions(spark, f"{data_dir}/topic_log.parquet", scratch_dir(spark, "taxi_sessions"))


# ---------------------------------------------------------------- late data


def late_day_counts(spark: SparkSession, topic: str, work: str, delay_hours: int = 1, max_per_trigger: int | None = None) -> DataFrame:
    """Messages per day of the publisher's stamp, streamed from ``topic``, without those that reached the topic more
    than ``delay_hours`` after their day ended; ``late`` counts these.

    Whether a message is late follows from its own times alone, so neither order nor batches matter. Messages without a
    readable stamp are not counted.
    """
    table = KeptTable(f"{work}/days", "messages bigint, late bigint, day date", by="day", key="messages")
    stamp, hour = F.col("ingestion_timestamp").try_cast("timestamp"), 3_600_000_000

    def merge(known: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        closed = (F.unix_date("day") + 1).cast("long") * 24 * hour + delay_hours * hour
        late = F.coalesce((F.unix_micros(EVENT_TIME) > closed).cast("long"), F.lit(0))
        stamped = batch.select(utc_date(stamp).alias("day"), EVENT_TIME).where("day is not null")
        counts = stamped.groupBy("day").agg(F.sum(1 - late).alias("messages"), F.sum(late).alias("late"))
        return _add_counts(known, counts, ["day"], "day")

    return _follow(topic, f"{work}/checkpoint", table, merge, spark, max_per_trigger).select("day", "messages", "late")


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day counts of the topic's messages by publisher stamp; messages that arrive over an hour after their day ended are
    left out and counted apart."""
    return late_day_counts(spark, f"{data_dir}/topic_log.parquet", scratch_dir(spark, "late_drop"))
