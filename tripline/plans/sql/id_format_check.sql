WITH f AS (
  SELECT "partition", "offset", trip_id, taxi_id,
    coalesce(trip_id IS NOT NULL AND NOT regexp_full_match(trip_id, '[0-9a-f]{40}'), false) AS bad_trip_id,
    coalesce(taxi_id IS NOT NULL AND taxi_id <> '' AND NOT regexp_full_match(taxi_id, '[0-9a-f]{128}'), false) AS bad_taxi_id
  FROM landed_topic
)
SELECT * FROM f WHERE bad_trip_id OR bad_taxi_id
