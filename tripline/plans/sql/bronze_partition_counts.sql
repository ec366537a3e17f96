SELECT ingestion_year, ingestion_month, ingestion_day, count(*) AS rows, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (WHERE trip_id IS NULL) AS malformed
FROM bronze_trips GROUP BY 1, 2, 3
