SELECT CAST(row_number() OVER (ORDER BY trip_id ASC NULLS LAST, trip_miles ASC NULLS LAST) AS INTEGER) AS position,
       trip_id, trip_miles
FROM (SELECT trip_id, trip_miles, {num:trip_seconds} FROM bronze_trips)
WHERE num_trip_seconds < 100
ORDER BY position
LIMIT 20
