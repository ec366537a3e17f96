WITH k AS (
  SELECT company, {company_key:company} AS company_key, regexp_replace(company, '^\s+|\s+$', '', 'g') AS trimmed
  FROM bronze_trips WHERE regexp_replace(company, '^\s+|\s+$', '', 'g') <> ''
), t AS (
  SELECT company_key, trimmed, count(*) AS n FROM k GROUP BY 1, 2
), d AS (
  SELECT company_key, arg_min(trimmed, (-n, trimmed)) AS display, sum(n) AS rows FROM t GROUP BY 1
), s AS (
  SELECT company_key, list_sort(list(DISTINCT company)) AS spellings FROM k GROUP BY 1
)
SELECT s.company_key, spellings, display, CAST(rows AS BIGINT) AS rows FROM s JOIN d USING (company_key)
