WITH t AS (SELECT trip_id, count(*) AS topic_messages FROM landed_topic WHERE trip_id IS NOT NULL GROUP BY trip_id),
b AS (SELECT trip_id, count(*) AS bronze_rows FROM bronze_trips WHERE trip_id IS NOT NULL GROUP BY trip_id)
SELECT trip_id, topic_messages, bronze_rows FROM t JOIN b USING (trip_id)
