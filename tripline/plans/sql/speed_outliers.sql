SELECT trip_id, taxi_id, trip_miles, trip_seconds, trip_miles / (trip_seconds / 3600.0) AS mph
FROM silver_trips WHERE trip_seconds > 0 AND trip_miles IS NOT NULL AND trip_miles / (trip_seconds / 3600.0) > 80
