SELECT CAST(trip_start AS DATE) AS trip_date, count(*) AS trips, sum(trip_miles) AS total_miles,
       sum(trip_total) AS total_revenue, avg(trip_seconds) AS avg_seconds
FROM silver_trips
GROUP BY 1
