SELECT
  trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp,
  CASE WHEN num_trip_seconds % 1 = 0 THEN TRY_CAST(num_trip_seconds AS BIGINT) END AS trip_seconds,
  num_trip_miles AS trip_miles,
  pickup_census_tract, dropoff_census_tract,
  CASE WHEN num_pickup_community_area % 1 = 0 THEN TRY_CAST(num_pickup_community_area AS BIGINT) END AS pickup_community_area,
  CASE WHEN num_dropoff_community_area % 1 = 0 THEN TRY_CAST(num_dropoff_community_area AS BIGINT) END AS dropoff_community_area,
  num_pickup_centroid_latitude AS pickup_centroid_latitude,
  num_pickup_centroid_longitude AS pickup_centroid_longitude,
  num_dropoff_centroid_latitude AS dropoff_centroid_latitude,
  num_dropoff_centroid_longitude AS dropoff_centroid_longitude,
  num_fare AS fare, num_tips AS tips, num_tolls AS tolls, num_extras AS extras, num_trip_total AS trip_total,
  payment_type, company, ingestion_timestamp
FROM (
  SELECT *,
    {num:trip_seconds}, {num:trip_miles}, {num:pickup_community_area}, {num:dropoff_community_area},
    {num:pickup_centroid_latitude}, {num:pickup_centroid_longitude}, {num:dropoff_centroid_latitude},
    {num:dropoff_centroid_longitude}, {num:fare}, {num:tips}, {num:tolls}, {num:extras}, {num:trip_total}
  FROM bronze_trips
  WHERE trip_id IS NOT NULL AND trip_id <> ''
)
