WITH c AS (
  SELECT ingestion_timestamp AS s,
    CASE WHEN ingestion_timestamp IS NULL THEN 'null'
      WHEN regexp_replace(ingestion_timestamp, '\s', '', 'g') = '' THEN 'empty'
      WHEN regexp_full_match(ingestion_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}(\+00:00|Z)') THEN 'utc_fraction'
      WHEN regexp_full_match(ingestion_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\+00:00|Z)') THEN 'utc_whole'
      WHEN regexp_full_match(ingestion_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}') THEN 'offset'
      ELSE 'other' END AS stamp_class
  FROM landed_topic
)
SELECT stamp_class, count(*) AS messages, min(s) AS example FROM c GROUP BY stamp_class
