SELECT payment_type, count(*) AS landed_rows, count(DISTINCT taxi_id) AS taxis FROM bronze_trips GROUP BY payment_type
