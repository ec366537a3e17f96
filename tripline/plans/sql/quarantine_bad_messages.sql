-- Messages without a usable trip and the first reason that applies.
WITH m AS (
  SELECT "partition", "offset", "timestamp", value, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS payload
  FROM topic_log
), r AS (
  SELECT "partition", "offset", "timestamp", payload,
    CASE WHEN value IS NULL THEN 'null_value'
      WHEN octet_length(value) = 0 THEN 'empty_value'
      WHEN NOT json_valid(payload) THEN 'not_json'
      WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
      WHEN coalesce(json_type(payload, '$."trip_id"') = 'VARCHAR' AND json_extract_string(payload, '$."trip_id"') <> '', false) THEN NULL
      ELSE 'missing_trip_id' END AS reason
  FROM m
)
SELECT "partition", "offset", "timestamp", payload, reason FROM r WHERE reason IS NOT NULL
