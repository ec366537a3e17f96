WITH o AS (
  SELECT list_distinct(CASE WHEN json_valid(txt) THEN json_keys(txt) END) AS keys
  FROM (SELECT decode(value) AS txt FROM topic_log WHERE value IS NOT NULL)
  WHERE CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END
)
SELECT key_name, count(*) AS messages,
  key_name IN ('trip_id', 'taxi_id', 'trip_start_timestamp', 'trip_end_timestamp', 'trip_seconds', 'trip_miles',
    'pickup_census_tract', 'dropoff_census_tract', 'pickup_community_area', 'dropoff_community_area', 'fare', 'tips',
    'tolls', 'extras', 'trip_total', 'payment_type', 'company', 'pickup_centroid_latitude', 'pickup_centroid_longitude',
    'pickup_centroid_location', 'dropoff_centroid_latitude', 'dropoff_centroid_longitude', 'dropoff_centroid_location',
    'ingestion_timestamp') AS known
FROM (SELECT unnest(keys) AS key_name FROM o) GROUP BY key_name
