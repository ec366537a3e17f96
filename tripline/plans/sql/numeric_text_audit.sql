-- Forms of the numeric text fields of the raw table, per column.
WITH u AS (
  SELECT unnest(['trip_seconds', 'pickup_community_area', 'dropoff_community_area', 'trip_miles', 'pickup_centroid_latitude', 'pickup_centroid_longitude', 'dropoff_centroid_latitude', 'dropoff_centroid_longitude', 'fare', 'tips', 'tolls', 'extras', 'trip_total']) AS column_name, unnest([trip_seconds, pickup_community_area, dropoff_community_area, trip_miles, pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude, fare, tips, tolls, extras, trip_total]) AS v FROM bronze_trips
), t AS (SELECT column_name, v, regexp_replace(v, '^\s+|\s+$', '', 'g') AS x FROM u)
SELECT column_name,
  CASE WHEN v IS NULL THEN 'null' WHEN x = '' THEN 'empty'
    WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'number'
    WHEN regexp_matches(x, '^-?\$') THEN 'currency'
    WHEN regexp_full_match(x, '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?') THEN 'thousands'
    ELSE 'other' END AS form,
  count(*) AS rows, min(v) AS example
FROM t GROUP BY 1, 2
