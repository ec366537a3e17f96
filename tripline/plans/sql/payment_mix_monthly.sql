WITH c AS (
  SELECT strftime(trip_start, '%Y-%m') AS month, {payment_key:payment_type} AS payment, count(*) AS trips
  FROM silver_trips WHERE trip_start IS NOT NULL GROUP BY 1, 2
)
SELECT month, payment, trips, trips / sum(trips) OVER (PARTITION BY month) AS share FROM c
