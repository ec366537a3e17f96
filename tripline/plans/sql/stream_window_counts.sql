SELECT time_bucket(INTERVAL 15 MINUTES, kafka_record_timestamp) AS window_start,
  time_bucket(INTERVAL 15 MINUTES, kafka_record_timestamp) + INTERVAL 15 MINUTES AS window_end,
  count(*) AS messages, count(trip_id) AS trips
FROM landed_topic GROUP BY 1, 2
