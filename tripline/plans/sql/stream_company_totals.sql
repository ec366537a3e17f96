SELECT {company_key:company} AS company, count(*) AS messages, sum(num_trip_total) AS revenue
FROM (SELECT *, {num:trip_total} FROM landed_topic) WHERE trip_id IS NOT NULL GROUP BY 1
