WITH l AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(kafka_record_timestamp) // 86400000000 AS INTEGER) AS record_date,
    epoch_us(kafka_record_timestamp) - epoch_us(CAST(ingestion_timestamp AS TIMESTAMPTZ)) AS lag_us
  FROM landed_topic
  WHERE regexp_full_match(ingestion_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY record_date ORDER BY lag_us) AS rn, count(*) OVER (PARTITION BY record_date) AS n FROM l
)
SELECT record_date, max(n) AS messages,
  min(lag_us) FILTER (WHERE rn >= (n + 1) // 2) AS p50_lag_us,
  min(lag_us) FILTER (WHERE rn >= (99 * n + 99) // 100) AS p99_lag_us,
  max(lag_us) AS max_lag_us
FROM r GROUP BY record_date
