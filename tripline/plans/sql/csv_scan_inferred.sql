-- The type each export column takes over all records after blanking missing-value tokens.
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
),
names AS (SELECT DISTINCT unnest(clean_names) AS column_name FROM headers),
cells AS (
  SELECT names.column_name,
    CASE WHEN list_position(h.clean_names, names.column_name) > 0 THEN d.cells[list_position(h.clean_names, names.column_name)] END AS raw
  FROM data d JOIN headers h USING (file_name), names
),
blanked AS (SELECT column_name, CASE WHEN raw IS NULL OR raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE raw END AS cell FROM cells),
agg AS (
  SELECT column_name,
    count(*) FILTER (WHERE cell IS NULL) AS null_cells,
    count(cell) AS filled,
    bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) FILTER (WHERE cell IS NOT NULL) AS all_int,
    bool_and(regexp_full_match(cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) FILTER (WHERE cell IS NOT NULL) AS all_num,
    bool_and(cell IN ('true', 'false')) FILTER (WHERE cell IS NOT NULL) AS all_bool
  FROM blanked GROUP BY column_name
)
SELECT column_name,
  CASE WHEN filled = 0 THEN 'string' WHEN all_int THEN 'bigint' WHEN all_num THEN 'double' WHEN all_bool THEN 'boolean' ELSE 'string' END AS inferred_type,
  null_cells
FROM agg
