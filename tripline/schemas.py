"""Record layouts shared by every job: raw text trips, topic envelopes, the raw table and typed trips."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 23 trip fields of an export record, in export order.
TRIP_FIELDS: tuple[str, ...] = (
    "trip_id",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "pickup_centroid_location",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
    "dropoff_centroid_location",
)

STAMP_FIELD = "ingestion_timestamp"

# The 24 text fields every message carries: the trip fields and the publisher's stamp.
TEXT_FIELDS: tuple[str, ...] = TRIP_FIELDS + (STAMP_FIELD,)

RAW_SCHEMA = StructType([StructField(name, StringType(), True) for name in TEXT_FIELDS])

PARTITION_COLUMNS: tuple[str, ...] = ("ingestion_year", "ingestion_month", "ingestion_day")

BRONZE_SCHEMA = StructType(
    list(RAW_SCHEMA.fields)
    + [
        StructField("kafka_record_timestamp", TimestampType(), True),
        StructField("ingestion_date", DateType(), True),
        StructField("ingestion_year", IntegerType(), True),
        StructField("ingestion_month", IntegerType(), True),
        StructField("ingestion_day", IntegerType(), True),
    ]
)

BRONZE_COLUMNS: tuple[str, ...] = tuple(f.name for f in BRONZE_SCHEMA.fields)

# What a Kafka source presents for each message.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# Typed trip record: whole numbers, decimal amounts and coordinates, the rest stays text.
WHOLE_FIELDS: tuple[str, ...] = ("trip_seconds", "pickup_community_area", "dropoff_community_area")
DOUBLE_FIELDS: tuple[str, ...] = (
    "trip_miles",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
)

TYPED_COLUMNS: tuple[str, ...] = (
    "trip_id",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "ingestion_timestamp",
)

SILVER_COLUMNS: tuple[str, ...] = TYPED_COLUMNS + ("trip_start", "trip_end")
