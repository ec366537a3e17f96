WITH d AS (
  SELECT "partition", "offset", trip_id, ingestion_date,
    DATE '1970-01-01' + CAST(epoch_us(kafka_record_timestamp) // 86400000000 AS INTEGER) AS record_date
  FROM landed_topic
)
SELECT "partition", "offset", trip_id, ingestion_date, record_date, CAST(record_date - ingestion_date AS INTEGER) AS days_late
FROM d WHERE ingestion_date IS NOT NULL AND record_date - ingestion_date >= 1
