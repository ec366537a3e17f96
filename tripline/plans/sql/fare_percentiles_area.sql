WITH r AS (
  SELECT pickup_community_area AS pickup_area, fare,
    row_number() OVER (PARTITION BY pickup_community_area ORDER BY fare) AS rn,
    count(*) OVER (PARTITION BY pickup_community_area) AS n
  FROM silver_trips WHERE fare IS NOT NULL AND pickup_community_area IS NOT NULL
)
SELECT pickup_area, max(n) AS trips,
  min(fare) FILTER (WHERE rn >= (n + 3) // 4) AS p25,
  min(fare) FILTER (WHERE rn >= (n + 1) // 2) AS p50,
  min(fare) FILTER (WHERE rn >= (3 * n + 3) // 4) AS p75
FROM r GROUP BY pickup_area
