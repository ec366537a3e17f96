"""Cheap estimates over the full history: sketches, heavy hitters and stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import company_key
from tripline.operators.landing import land_messages
from tripline.operators.materialize import materialize
from tripline.plans.trips import cleaned
from tripline.sources.tables import read_table


def approx_distinct_taxis(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active taxis per trip date, from a HyperLogLog++ sketch per day
    (relative standard deviation ``rsd``); sketches merge map-side, so no taxi list is shuffled."""
    s = cleaned(spark, data_dir, "taxi_id", "trip_start").where(
        F.col("taxi_id").isNotNull() & (F.col("taxi_id") != "") & F.col("trip_start").isNotNull()
    )
    return s.groupBy(F.to_date("trip_start").alias("trip_date")).agg(
        F.approx_count_distinct("taxi_id", rsd).cast("double").alias("taxis_est")
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per folded company: exact trip count and approximate median and 90th percentile fare.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most n / ``accuracy``).
    """
    s = cleaned(spark, data_dir, "fare", "company").where(F.col("fare").isNotNull())
    q = s.groupBy(company_key().alias("company")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("company", "trips", F.col("q")[0].alias("p50_est"), F.col("q")[1].alias("p90_est"))


def approx_heavy_taxis(spark: SparkSession, data_dir: str, min_share: float = 0.0075) -> DataFrame:
    """Taxi ids holding at least ``min_share`` of the topic's messages that carry a taxi id.

    Counts are combined map-side per taxi before the shuffle, so a fleet id with a third of the
    messages costs one partial row per task. The cut-off sits between the 0.5% that must not be reported
    and the 1% that must be.
    """
    landed = land_messages(read_table(spark, data_dir, "topic_log")).where(
        F.col("taxi_id").isNotNull() & (F.col("taxi_id") != "")
    )
    per_taxi = materialize(landed.groupBy("taxi_id").agg(F.count(F.lit(1)).alias("n")))
    total = per_taxi.agg(F.sum("n")).collect()[0][0] or 0
    heavy = per_taxi.where(F.col("n") >= F.lit(min_share * total))
    return heavy.select("taxi_id", F.col("n").cast("double").alias("est_messages"))


def sample_trips_by_company(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20240701) -> DataFrame:
    """Bernoulli sample of cleaned trips: each kept independently with probability ``fraction``, so
    every company stratum is sampled at the same rate. The draw is a hash of the trip id and seed, so
    a retried task keeps the same trips."""
    s = cleaned(spark, data_dir, "company", "trip_total")
    u = (F.pmod(F.xxhash64(F.col("trip_id"), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0))
    kept = s.where(u < fraction)
    return kept.select("trip_id", company_key().alias("company"), "trip_total")
