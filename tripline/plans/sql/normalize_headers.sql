-- Header line of every export file: its cells, their normalised names, and whether those are usable.
WITH headers AS (
  SELECT file_name, raw_names, list_transform(raw_names, lambda x: regexp_replace(regexp_replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '[^\p{L}\p{Nd}_]+', '_', 'g'), '^_+|_+$', '', 'g')) AS clean_names
  FROM (SELECT file_name, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
           THEN replace(substring(c, 2, length(c) - 2), '""', '"') ELSE c END) AS raw_names FROM export_lines WHERE line_no = 1)
)
SELECT file_name, raw_names, clean_names,
  NOT list_contains(clean_names, '') AND length(list_distinct(clean_names)) = length(clean_names) AS ok
FROM headers
