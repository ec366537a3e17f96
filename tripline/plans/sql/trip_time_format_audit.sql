-- Trip time formats in the raw table, per column, with how many parse.
WITH u AS (
  SELECT unnest(['trip_start_timestamp', 'trip_end_timestamp']) AS column_name,
    unnest([trip_start_timestamp, trip_end_timestamp]) AS v
  FROM bronze_trips
), c AS (
  SELECT column_name, v, {time:v} AS t,
    CASE WHEN v IS NULL THEN 'null'
      WHEN regexp_replace(v, '^\s+|\s+$', '', 'g') = '' THEN 'empty'
      WHEN regexp_full_match(v, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN 'twelve_hour'
      WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN 'iso_millis'
      ELSE 'other' END AS format
  FROM u
)
SELECT column_name, format, count(*) AS rows, count(t) AS parsed, min(v) AS example FROM c GROUP BY 1, 2
