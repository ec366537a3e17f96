WITH b AS (
  SELECT CASE WHEN trip_seconds IS NULL THEN 'null' WHEN trip_seconds < 0 THEN 'negative'
    WHEN trip_seconds < 60 THEN '0-59' WHEN trip_seconds < 300 THEN '60-299' WHEN trip_seconds < 900 THEN '300-899'
    WHEN trip_seconds < 1800 THEN '900-1799' WHEN trip_seconds < 3600 THEN '1800-3599'
    WHEN trip_seconds < 86400 THEN '3600-86399' ELSE '86400+' END AS bucket
  FROM silver_trips
), names AS (
  SELECT * FROM (VALUES ('null'), ('negative'), ('0-59'), ('60-299'), ('300-899'), ('900-1799'), ('1800-3599'), ('3600-86399'), ('86400+')) t(bucket)
), c AS (SELECT bucket, count(*) AS trips FROM b GROUP BY bucket)
SELECT names.bucket, coalesce(c.trips, 0) AS trips, coalesce(c.trips, 0) / (SELECT count(*) FROM silver_trips) AS share
FROM names LEFT JOIN c ON names.bucket = c.bucket
