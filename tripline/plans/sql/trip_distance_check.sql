WITH d AS (
  SELECT trip_id, trip_miles,
    2 * 3958.8 * asin(sqrt(
      pow(sin((radians(dropoff_centroid_latitude) - radians(pickup_centroid_latitude)) / 2), 2)
      + cos(radians(pickup_centroid_latitude)) * cos(radians(dropoff_centroid_latitude))
        * pow(sin((radians(dropoff_centroid_longitude) - radians(pickup_centroid_longitude)) / 2), 2))) AS straight_miles
  FROM silver_trips
  WHERE pickup_centroid_latitude IS NOT NULL AND pickup_centroid_longitude IS NOT NULL
    AND dropoff_centroid_latitude IS NOT NULL AND dropoff_centroid_longitude IS NOT NULL
)
SELECT trip_id, straight_miles, trip_miles, coalesce(trip_miles < straight_miles, false) AS shorter_than_straight FROM d
