SELECT taxi_id, min(trip_start) AS first_start, max(trip_start) AS last_start, count(*) AS trips,
       count(DISTINCT CAST(trip_start AS DATE)) AS active_days
FROM silver_trips WHERE taxi_id IS NOT NULL AND taxi_id <> '' AND trip_start IS NOT NULL
GROUP BY taxi_id
