-- The cleaned trip table: typed rows with a trip id, one per trip id (latest record time, then the
-- greatest stamp, then the greatest field values), trip times parsed. Numbers are read only from plain decimal or exponent text.
WITH typed AS (
  SELECT
    trip_id,
    taxi_id,
    trip_start_timestamp,
    trip_end_timestamp,
    CASE WHEN num_trip_seconds % 1 = 0 THEN TRY_CAST(num_trip_seconds AS BIGINT) END AS trip_seconds,
    num_trip_miles AS trip_miles,
    pickup_census_tract,
    dropoff_census_tract,
    CASE WHEN num_pickup_community_area % 1 = 0 THEN TRY_CAST(num_pickup_community_area AS BIGINT) END AS pickup_community_area,
    CASE WHEN num_dropoff_community_area % 1 = 0 THEN TRY_CAST(num_dropoff_community_area AS BIGINT) END AS dropoff_community_area,
    num_pickup_centroid_latitude AS pickup_centroid_latitude,
    num_pickup_centroid_longitude AS pickup_centroid_longitude,
    num_dropoff_centroid_latitude AS dropoff_centroid_latitude,
    num_dropoff_centroid_longitude AS dropoff_centroid_longitude,
    num_fare AS fare,
    num_tips AS tips,
    num_tolls AS tolls,
    num_extras AS extras,
    num_trip_total AS trip_total,
    payment_type,
    company,
    ingestion_timestamp,
    kafka_record_timestamp
  FROM (
    SELECT *,
      {num:trip_seconds}, {num:trip_miles}, {num:pickup_community_area}, {num:dropoff_community_area},
      {num:pickup_centroid_latitude}, {num:pickup_centroid_longitude}, {num:dropoff_centroid_latitude},
      {num:dropoff_centroid_longitude}, {num:fare}, {num:tips}, {num:tolls}, {num:extras}, {num:trip_total}
    FROM bronze_trips
    WHERE trip_id IS NOT NULL AND trip_id <> ''
  )
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY trip_id ORDER BY kafka_record_timestamp DESC, ingestion_timestamp DESC NULLS LAST,
      -- full ties: the copy with the greatest field values, compared in record order
      taxi_id DESC NULLS LAST,
      trip_start_timestamp DESC NULLS LAST,
      trip_end_timestamp DESC NULLS LAST,
      trip_seconds DESC NULLS LAST,
      trip_miles DESC NULLS LAST,
      pickup_census_tract DESC NULLS LAST,
      dropoff_census_tract DESC NULLS LAST,
      pickup_community_area DESC NULLS LAST,
      dropoff_community_area DESC NULLS LAST,
      pickup_centroid_latitude DESC NULLS LAST,
      pickup_centroid_longitude DESC NULLS LAST,
      dropoff_centroid_latitude DESC NULLS LAST,
      dropoff_centroid_longitude DESC NULLS LAST,
      fare DESC NULLS LAST,
      tips DESC NULLS LAST,
      tolls DESC NULLS LAST,
      extras DESC NULLS LAST,
      trip_total DESC NULLS LAST,
      payment_type DESC NULLS LAST,
      company DESC NULLS LAST
  ) AS rn
  FROM typed
)
SELECT
  trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
  pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
  pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude,
  fare, tips, tolls, extras, trip_total, payment_type, company, ingestion_timestamp,
  {time:trip_start_timestamp} AS trip_start,
  {time:trip_end_timestamp} AS trip_end
FROM ranked
WHERE rn = 1
