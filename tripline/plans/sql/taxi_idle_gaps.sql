WITH o AS (
  SELECT taxi_id, trip_id, trip_start,
    lag(trip_id) OVER w AS prev_trip_id,
    lag(coalesce(trip_end, trip_start)) OVER w AS prev_free
  FROM silver_trips WHERE taxi_id IS NOT NULL AND taxi_id <> '' AND trip_start IS NOT NULL
  WINDOW w AS (PARTITION BY taxi_id ORDER BY trip_start, trip_id)
)
SELECT taxi_id, trip_id, prev_trip_id, (epoch_us(trip_start) - epoch_us(prev_free)) / 60e6 AS gap_minutes
FROM o WHERE prev_trip_id IS NOT NULL
