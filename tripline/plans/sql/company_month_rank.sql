WITH a AS (
  SELECT strftime(trip_start, '%Y-%m') AS month, {company_key:company} AS company, sum(trip_total) AS revenue, count(*) AS trips
  FROM silver_trips WHERE trip_start IS NOT NULL AND trip_total IS NOT NULL AND {company_key:company} IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, company, revenue, trips, CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank FROM a
