"""Keeping the cleaned trips and the daily company revenue up to date as messages land.

Both tables are partitioned by trip date. New trips replace only the dates they change, and only those dates are added
up again; all others keep their files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tripline.functions import company_key
from tripline.operators.landing import land_messages
from tripline.operators.materialize import materialize
from tripline.operators.silver import silver_with_record_time
from tripline.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, PARTITION_COLUMNS, SILVER_COLUMNS
from tripline.sources.bronze import read_bronze, write_bronze
from tripline.sources.changes import KeptTable, in_partitions
from tripline.sources.tables import read_table, scratch_dir
from tripline.sources.topic import read_topic_stream
from tripline.streaming.backfill import backfill_until_done, batch_appender

RECORD_TIME = "kafka_record_timestamp"
REVENUE_SCHEMA = "company string, trips bigint, revenue double, tips double, trip_date date"


def _dated(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_date", F.to_date("trip_start"))


def cleaned_table(path: str, trips: DataFrame) -> KeptTable:
    """The cleaned trip table at ``path``, with the columns of ``trips`` and the trip date."""
    schema = StructType([f for f in trips.schema if f.name in (*SILVER_COLUMNS, RECORD_TIME)]).add("trip_date", DateType())
    return KeptTable(path, schema, by="trip_date", key="trip_id", spread=("trip_id",))


def revenue_table(path: str) -> KeptTable:
    """The table of trips, revenue and tips per company and trip date at ``path``."""
    return KeptTable(path, REVENUE_SCHEMA, by="trip_date", key="trips", spread=("company",))


def merge_trips(spark: SparkSession, table: KeptTable, updates: DataFrame, name: str) -> DataFrame:
    """Upsert ``updates`` (one row per trip) by trip id and return the dates whose trips changed.

    A trip is taken if it is new or its record time is later than the table's. A trip that moves to another date
    changes both. Of the table, only ids and record times are read in full. Merging the same trips again changes nothing.
    """

    def change() -> tuple[DataFrame, DataFrame]:
        current = table.read(spark)
        known = current.select("trip_id", F.col("trip_date").alias("old_date"), F.col(RECORD_TIME).alias("old_time"), F.lit(True).alias("known"))
        newer = F.col("known").isNull() | F.col("old_time").isNull() | (F.col(RECORD_TIME) > F.col("old_time"))
        taken = materialize(_dated(updates).join(known, "trip_id", "left").where(newer), "changed_trips")
        dates = taken.select("trip_date").unionByName(taken.where("known").select(F.col("old_date").alias("trip_date")))
        dates = materialize(dates.distinct(), "changed_dates")
        rest = in_partitions(current, "trip_date", dates).join(taken.select("trip_id"), "trip_id", "left_anti")
        return dates, rest.unionByName(taken.select(*current.columns))

    return table.replace(spark, name, change)


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Trips, revenue and tips per company and ``trip_date``; nulls are groups of their own."""
    return trips.groupBy(company_key().alias("company"), "trip_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_total").alias("revenue"), F.sum("tips").alias("tips")
    )


def refresh_revenue(spark: SparkSession, table: KeptTable, trips: KeptTable, dates: DataFrame, name: str) -> None:
    """Add up the given dates again from the cleaned trips; all other dates stay as they are."""
    table.replace(spark, name, lambda: (dates, daily_revenue(in_partitions(trips.read(spark), "trip_date", dates))))


def land_and_refresh(
    spark: SparkSession, topic: str, raw_path: str, trips: KeptTable, revenue: KeptTable | None, checkpoint: str, **source: str
) -> None:
    """Land everything now on ``topic`` in the raw table, merge its trips into the cleaned table and bring the daily
    revenue up to date, then stop. Each micro-batch goes through all tables before the next one; one that runs again
    after a stop has no further effect. A later call with the same checkpoint goes on from there."""
    app = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]
    append = batch_appender(spark, raw_path, app)

    def land(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        name = f"{app}-{batch_id}"
        dates = merge_trips(spark, trips, silver_with_record_time(batch), name)
        if revenue is not None:
            refresh_revenue(spark, revenue, trips, dates, name)

    stream = land_messages(read_topic_stream(spark, topic, **source)).writeStream.foreachBatch(land)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def start_tables(spark: SparkSession, raw: DataFrame, work: str) -> tuple[str, KeptTable, KeptTable]:
    """Write the raw table, the cleaned trips and the daily revenue of ``raw`` rows under the new folder ``work``."""
    write_bronze(raw.select(*BRONZE_COLUMNS), f"{work}/bronze", mode="error")
    first = silver_with_record_time(read_bronze(spark, f"{work}/bronze"))
    trips, revenue = cleaned_table(f"{work}/silver", first), revenue_table(f"{work}/gold")
    trips.create(_dated(first))
    revenue.create(daily_revenue(trips.read(spark)))
    return f"{work}/bronze", trips, revenue


def drop_repeated_rows(spark: SparkSession, path: str, name: str) -> None:
    """Keep one of all rows of the raw table at ``path`` that are equal in every column, nulls being equal. Only days that
    hold such rows are written again. ``name`` is new for each repair; after a stop, the same name completes it."""
    table = KeptTable(path, BRONZE_SCHEMA, by=PARTITION_COLUMNS, key=RECORD_TIME, spread=("trip_id",))

    def change() -> tuple[DataFrame, DataFrame]:
        rows = table.read(spark)
        hashes = [F.xxhash64(*BRONZE_COLUMNS).alias("h1"), F.xxhash64(F.lit(1), *BRONZE_COLUMNS).alias("h2")]
        seen = rows.select(*PARTITION_COLUMNS, *hashes).groupBy(*PARTITION_COLUMNS, "h1", "h2").agg(F.count(F.lit(1)).alias("n"))
        days = materialize(seen.where("n > 1").select(*PARTITION_COLUMNS).distinct(), "repeated_days")
        return days, in_partitions(rows, PARTITION_COLUMNS, days).dropDuplicates()

    table.replace(spark, name, change)


def restart_ingest(spark: SparkSession, topic: str, raw_path: str, checkpoint: str, **source: str) -> None:
    """Recover the ingest after its checkpoint is lost: land the whole topic again on the existing raw table, then drop the
    rows that earlier runs had landed already. ``checkpoint`` is a new folder; later runs with it land only new messages."""
    backfill_until_done(spark, topic, raw_path, checkpoint, **source)
    drop_repeated_rows(spark, raw_path, hashlib.sha1(checkpoint.encode()).hexdigest()[:16])


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's trips into the cleaned trip table, replacing only the dates whose trips change."""
    first = silver_with_record_time(read_table(spark, data_dir, "bronze_trips"))
    table = cleaned_table(scratch_dir(spark, "silver_merge") + "/silver", first)
    table.create(_dated(first))
    merge_trips(spark, table, silver_with_record_time(land_messages(read_table(spark, data_dir, "topic_log"))), "topic")
    return table.read(spark).select(*SILVER_COLUMNS)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily company revenue after the topic landed: raw table, cleaned trips and revenue are updated in place."""
    work = scratch_dir(spark, "gold_refresh")
    raw, trips, revenue = start_tables(spark, read_table(spark, data_dir, "bronze_trips"), work)
    land_and_refresh(spark, f"{data_dir}/topic_log.parquet", raw, trips, revenue, f"{work}/checkpoint")
    return revenue.read(spark).select("company", "trip_date", "trips", "revenue", "tips")
