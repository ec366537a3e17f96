WITH d AS (
  SELECT {company_key:company} AS company, CAST(trip_start AS DATE) AS trip_date, sum(trip_total) AS revenue
  FROM silver_trips WHERE trip_start IS NOT NULL AND trip_total IS NOT NULL AND {company_key:company} IS NOT NULL
  GROUP BY 1, 2
)
SELECT company, trip_date, revenue,
  sum(revenue) OVER (PARTITION BY company ORDER BY trip_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS revenue_7d
FROM d
