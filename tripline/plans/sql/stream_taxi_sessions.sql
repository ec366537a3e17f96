WITH e AS (
  SELECT taxi_id, kafka_record_timestamp AS ts FROM landed_topic WHERE taxi_id IS NOT NULL AND taxi_id <> ''
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY taxi_id ORDER BY ts) IS NULL
    OR ts >= lag(ts) OVER (PARTITION BY taxi_id ORDER BY ts) + INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS new_session
  FROM e
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY taxi_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT taxi_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTES AS session_end, count(*) AS messages
FROM s GROUP BY taxi_id, sid
