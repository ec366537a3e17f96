SELECT pickup_community_area AS pickup_area, dropoff_community_area AS dropoff_area, count(*) AS trips,
       avg(fare) AS avg_fare, avg(trip_miles) AS avg_miles
FROM silver_trips WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
GROUP BY 1, 2
