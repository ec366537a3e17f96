WITH f AS (
  SELECT trip_id, pickup_community_area AS pickup_area, fare FROM silver_trips
  WHERE fare IS NOT NULL AND pickup_community_area IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_area ORDER BY fare) AS rn, count(*) OVER (PARTITION BY pickup_area) AS n FROM f
), med AS (
  SELECT pickup_area, min(fare) FILTER (WHERE rn >= (n + 1) // 2) AS area_median FROM r GROUP BY pickup_area
), dev AS (
  SELECT f.*, med.area_median, abs(f.fare - med.area_median) AS d FROM f JOIN med USING (pickup_area)
), rd AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_area ORDER BY d) AS rn, count(*) OVER (PARTITION BY pickup_area) AS n FROM dev
), mad AS (
  SELECT pickup_area, min(d) FILTER (WHERE rn >= (n + 1) // 2) AS area_mad FROM rd GROUP BY pickup_area
)
SELECT trip_id, pickup_area, fare, area_median, area_mad, d / area_mad AS score
FROM dev JOIN mad USING (pickup_area)
WHERE area_mad > 0 AND d > 5 * area_mad
