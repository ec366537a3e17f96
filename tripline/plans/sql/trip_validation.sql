WITH f AS (
  SELECT trip_id,
    coalesce(taxi_id IS NULL OR taxi_id = '', false) AS missing_taxi,
    coalesce(trip_seconds IS NULL OR trip_seconds < 0, false) AS bad_seconds,
    coalesce(trip_miles IS NULL OR trip_miles < 0, false) AS bad_miles,
    coalesce(trip_start IS NULL OR (trip_end IS NOT NULL AND trip_end < trip_start), false) AS bad_times,
    coalesce(fare IS NULL OR fare < 0, false) AS bad_fare,
    coalesce(fare IS NULL OR tips IS NULL OR tolls IS NULL OR extras IS NULL OR trip_total IS NULL
      OR abs(trip_total - (fare + tips + tolls + extras)) > 0.01, false) AS total_mismatch
  FROM silver_trips
)
SELECT *, NOT (missing_taxi OR bad_seconds OR bad_miles OR bad_times OR bad_fare OR total_mismatch) AS valid FROM f
