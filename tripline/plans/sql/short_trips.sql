SELECT trip_miles
FROM (SELECT trip_miles, {num:trip_seconds} FROM bronze_trips)
WHERE num_trip_seconds < 100
