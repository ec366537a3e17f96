SELECT {company_key:company} AS company, CAST(trip_start AS DATE) AS trip_date, count(*) AS trips,
       sum(trip_total) AS revenue, sum(tips) AS tips
FROM silver_trips
GROUP BY 1, 2
