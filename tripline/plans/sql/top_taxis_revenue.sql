WITH t AS (
  SELECT taxi_id, sum(trip_total) AS revenue, count(*) AS trips FROM silver_trips
  WHERE taxi_id IS NOT NULL AND taxi_id <> '' GROUP BY taxi_id HAVING sum(trip_total) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, taxi_id) AS INTEGER) AS rank, taxi_id, revenue, trips
FROM t ORDER BY rank LIMIT 10
