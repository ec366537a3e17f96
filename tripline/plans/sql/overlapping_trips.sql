WITH t AS (
  SELECT taxi_id, trip_id, trip_start, trip_end FROM silver_trips
  WHERE taxi_id IS NOT NULL AND taxi_id <> '' AND trip_start IS NOT NULL AND trip_end IS NOT NULL AND trip_end > trip_start
)
SELECT a.taxi_id, a.trip_id AS trip_id_a, b.trip_id AS trip_id_b,
  (epoch_us(least(a.trip_end, b.trip_end)) - epoch_us(greatest(a.trip_start, b.trip_start))) / 60e6 AS overlap_minutes
FROM t a JOIN t b ON a.taxi_id = b.taxi_id AND a.trip_id < b.trip_id
  AND a.trip_start < b.trip_end AND b.trip_start < a.trip_end
