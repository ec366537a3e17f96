"""Physical plans: the landing chain is narrow, scans read only the columns they need, day filters prune
partitions, and no job runs Python per row."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripline.operators.landing import land_messages
from tripline.plans import landing, trips
from tripline.plans.catalog import jobs
from tripline.sources.bronze import read_bronze, write_bronze
from tripline.sources.tables import read_table, scratch_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_chain_has_no_shuffle_and_no_python(spark, sf001):
    text = plan(land_messages(read_table(spark, sf001, "topic_log")))
    assert "Exchange" not in text
    assert "EvalPython" not in text


def test_short_trips_reads_two_columns_with_a_pushed_filter(spark, sf001):
    text = plan(landing.short_trips(spark, sf001))
    assert "ReadSchema: struct<trip_seconds:string,trip_miles:string>" in text
    assert "IsNotNull(trip_seconds)" in text


def test_day_filters_prune_partitions(spark, sf001):
    path = scratch_dir(spark, "test-prune") + "/bronze"
    write_bronze(read_table(spark, sf001, "bronze_trips"), path, mode="error")
    table = read_bronze(spark, path).where(
        (F.col("ingestion_year") == 2024) & (F.col("ingestion_month") == 6) & (F.col("ingestion_day") == 12)
    )
    text = plan(table)
    assert "PartitionFilters: [isnotnull(ingestion_year" in text
    assert table.count() == read_table(spark, sf001, "bronze_trips").where("ingestion_date = DATE'2024-06-12'").count()
    assert len([d for d in os.listdir(path.removeprefix("file:")) if d.startswith("ingestion_year=")]) >= 1


BATCH_JOBS = [
    name
    for name in jobs()
    if not name.startswith("stream_")
    and name not in ("fare_regression", "tip_classifier", "duration_regression", "pickup_kmeans", "area_pagerank",
                     "bronze_ingest", "bronze_backfill", "csv_to_bronze", "quarantine_bad_messages", "stream_ingest_progress",
                     "bronze_partition_files")
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_stay_in_the_jvm(spark, sf0001, name):
    text = plan(jobs()[name](spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_latest_copy_is_combined_before_the_shuffle(spark, sf001):
    text = plan(trips.cleaned(spark, sf001))
    # a partial aggregate below the exchange, a final one above it
    assert text.count("SortAggregate") + text.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "name,most",
    [("short_trips", 0), ("typed_trips", 0), ("trip_distance_check", 1), ("daily_trip_summary", 2), ("company_daily_revenue", 2)],
)
def test_shuffle_count(spark, sf001, name, most):
    # One shuffle builds the cleaned table (latest copy per trip), one per report aggregate. Cached
    # tables left by other tests would print their own plans inside this one, so drop them first.
    spark.catalog.clearCache()
    text = plan(jobs()[name](spark, sf001))
    assert text.count("Exchange hashpartitioning") + text.count("Exchange rangepartitioning") <= most


def test_reports_read_only_the_columns_they_need(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = plan(trips.daily_trip_summary(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    columns = {c.split(":")[0] for c in text.split("ReadSchema: struct<")[1].split(">")[0].split(",")}
    assert columns == {
        "trip_id", "trip_start_timestamp", "trip_miles", "trip_seconds", "trip_total",
        "ingestion_timestamp", "kafka_record_timestamp",
    }
