"""Every runnable job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripline.plans import audits, duty, estimates, landing, models, recovery, trips, upkeep
from tripline.streaming import monitors

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (landing, trips, duty, audits, upkeep, recovery, estimates, models, monitors)

_NAMES = (
    # landing
    "normalize_headers", "clean_csv", "publish_csv", "csv_to_bronze", "bronze_ingest", "bronze_backfill", "stream_ingest_progress",
    "short_trips", "short_trips_preview", "raw_table_sql",
    # cleaned trips and reports
    "typed_trips", "silver_trips", "daily_trip_summary", "company_daily_revenue", "payment_mix_monthly",
    "payment_pivot", "trip_seconds_histogram", "company_month_rank", "revenue_cube", "rolling_company_revenue",
    "company_name_canonical", "taxi_daily_activity", "top_taxis_revenue", "taxi_first_last_trip", "taxi_idle_gaps",
    "overlapping_trips", "taxi_shifts", "taxi_company_history", "fleet_peak", "area_od_flows", "hourly_pickups_area", "fare_percentiles_area", "fare_anomalies",
    "tip_rate_by_payment", "speed_outliers", "trip_distance_check", "trip_validation",
    # audits and maintenance
    "stamp_format_audit", "schema_drift_keys", "id_format_check", "late_messages", "ingestion_lag",
    "topic_bronze_overlap", "quarantine_bad_messages", "csv_scan_inferred", "bronze_partition_counts",
    "duplicate_trip_report", "column_null_profile", "republish_bronze", "bronze_compaction", "export_typed_csv",
    "silver_merge", "gold_refresh", "recover_quarantined", "trip_time_format_audit", "numeric_text_audit", "bronze_partition_files",
    # estimates
    "approx_distinct_taxis", "approx_fare_quantiles", "approx_heavy_taxis", "sample_trips_by_company",
    # models
    "fare_regression", "tip_classifier", "duration_regression", "pickup_kmeans", "demand_forecast", "area_pagerank",
    # streaming monitors
    "stream_window_counts", "stream_dedup_trips", "stream_company_totals", "stream_taxi_sessions", "stream_late_drop",
)


def jobs() -> dict[str, Job]:
    """Job name to its function of ``(spark, data_dir)``."""
    found: dict[str, Job] = {}
    for name in _NAMES:
        for module in _MODULES:
            fn = getattr(module, name, None)
            if fn is not None:
                found[name] = fn
                break
        else:
            raise LookupError(f"job {name} is not defined")
    return found
