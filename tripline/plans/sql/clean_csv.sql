-- Every data record of the export files under its normalised header names; missing cells are ''.
WITH headers AS (
  SELECT file_name, raw_names, list_transform(raw_names, lambda x: regexp_replace(regexp_replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '[^\p{L}\p{Nd}_]+', '_', 'g'), '^_+|_+$', '', 'g')) AS clean_names
  FROM (SELECT file_name, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
           THEN replace(substring(c, 2, length(c) - 2), '""', '"') ELSE c END) AS raw_names FROM export_lines WHERE line_no = 1)
),
data AS (
  SELECT file_name, line_no, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
           THEN replace(substring(c, 2, length(c) - 2), '""', '"') ELSE c END) AS cells FROM export_lines WHERE line_no > 1 AND line <> ''
)
SELECT data.file_name, data.line_no,
  coalesce(CASE WHEN list_position(clean_names, 'trip_id') > 0 THEN cells[list_position(clean_names, 'trip_id')] END, '') AS trip_id,
  coalesce(CASE WHEN list_position(clean_names, 'taxi_id') > 0 THEN cells[list_position(clean_names, 'taxi_id')] END, '') AS taxi_id,
  coalesce(CASE WHEN list_position(clean_names, 'trip_start_timestamp') > 0 THEN cells[list_position(clean_names, 'trip_start_timestamp')] END, '') AS trip_start_timestamp,
  coalesce(CASE WHEN list_position(clean_names, 'trip_end_timestamp') > 0 THEN cells[list_position(clean_names, 'trip_end_timestamp')] END, '') AS trip_end_timestamp,
  coalesce(CASE WHEN list_position(clean_names, 'trip_seconds') > 0 THEN cells[list_position(clean_names, 'trip_seconds')] END, '') AS trip_seconds,
  coalesce(CASE WHEN list_position(clean_names, 'trip_miles') > 0 THEN cells[list_position(clean_names, 'trip_miles')] END, '') AS trip_miles,
  coalesce(CASE WHEN list_position(clean_names, 'pickup_census_tract') > 0 THEN cells[list_position(clean_names, 'pickup_census_tract')] END, '') AS pickup_census_tract,
  coalesce(CASE WHEN list_position(clean_names, 'dropoff_census_tract') > 0 THEN cells[list_position(clean_names, 'dropoff_census_tract')] END, '') AS dropoff_census_tract,
  coalesce(CASE WHEN list_position(clean_names, 'pickup_community_area') > 0 THEN cells[list_position(clean_names, 'pickup_community_area')] END, '') AS pickup_community_area,
  coalesce(CASE WHEN list_position(clean_names, 'dropoff_community_area') > 0 THEN cells[list_position(clean_names, 'dropoff_community_area')] END, '') AS dropoff_community_area,
  coalesce(CASE WHEN list_position(clean_names, 'fare') > 0 THEN cells[list_position(clean_names, 'fare')] END, '') AS fare,
  coalesce(CASE WHEN list_position(clean_names, 'tips') > 0 THEN cells[list_position(clean_names, 'tips')] END, '') AS tips,
  coalesce(CASE WHEN list_position(clean_names, 'tolls') > 0 THEN cells[list_position(clean_names, 'tolls')] END, '') AS tolls,
  coalesce(CASE WHEN list_position(clean_names, 'extras') > 0 THEN cells[list_position(clean_names, 'extras')] END, '') AS extras,
  coalesce(CASE WHEN list_position(clean_names, 'trip_total') > 0 THEN cells[list_position(clean_names, 'trip_total')] END, '') AS trip_total,
  coalesce(CASE WHEN list_position(clean_names, 'payment_type') > 0 THEN cells[list_position(clean_names, 'payment_type')] END, '') AS payment_type,
  coalesce(CASE WHEN list_position(clean_names, 'company') > 0 THEN cells[list_position(clean_names, 'company')] END, '') AS company,
  coalesce(CASE WHEN list_position(clean_names, 'pickup_centroid_latitude') > 0 THEN cells[list_position(clean_names, 'pickup_centroid_latitude')] END, '') AS pickup_centroid_latitude,
  coalesce(CASE WHEN list_position(clean_names, 'pickup_centroid_longitude') > 0 THEN cells[list_position(clean_names, 'pickup_centroid_longitude')] END, '') AS pickup_centroid_longitude,
  coalesce(CASE WHEN list_position(clean_names, 'pickup_centroid_location') > 0 THEN cells[list_position(clean_names, 'pickup_centroid_location')] END, '') AS pickup_centroid_location,
  coalesce(CASE WHEN list_position(clean_names, 'dropoff_centroid_latitude') > 0 THEN cells[list_position(clean_names, 'dropoff_centroid_latitude')] END, '') AS dropoff_centroid_latitude,
  coalesce(CASE WHEN list_position(clean_names, 'dropoff_centroid_longitude') > 0 THEN cells[list_position(clean_names, 'dropoff_centroid_longitude')] END, '') AS dropoff_centroid_longitude,
  coalesce(CASE WHEN list_position(clean_names, 'dropoff_centroid_location') > 0 THEN cells[list_position(clean_names, 'dropoff_centroid_location')] END, '') AS dropoff_centroid_location
FROM data JOIN headers USING (file_name)
