WITH c AS (
  SELECT pickup_community_area AS pickup_area, CAST(hour(trip_start) AS INTEGER) AS hour, count(*) AS trips
  FROM silver_trips WHERE trip_start IS NOT NULL AND pickup_community_area IS NOT NULL GROUP BY 1, 2
)
SELECT pickup_area, hour, trips, trips / sum(trips) OVER (PARTITION BY pickup_area) AS share_of_area FROM c
