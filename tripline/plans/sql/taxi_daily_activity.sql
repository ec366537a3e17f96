SELECT taxi_id, CAST(trip_start AS DATE) AS trip_date, count(*) AS trips, sum(trip_seconds) AS seconds,
       sum(trip_miles) AS miles, sum(trip_total) AS revenue
FROM silver_trips WHERE taxi_id IS NOT NULL AND taxi_id <> '' AND trip_start IS NOT NULL
GROUP BY 1, 2
