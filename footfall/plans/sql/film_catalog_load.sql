-- Accepted item lines (24+ fields, integer id), first line per id, with day-month-year dates.
WITH f AS (
  SELECT line_no, string_split(line, '|') AS p FROM catalog_files WHERE file = 'items'
), ok AS (
  SELECT line_no, p, CAST(p[1] AS INTEGER) AS film_id FROM f
  WHERE len(p) >= 24 AND regexp_full_match(p[1], '[+-]?[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY CAST(p[1] AS INTEGER) ORDER BY line_no) = 1
), d AS (
  SELECT film_id, p[2] AS title, p[3] AS r, p[4] AS v, p[5] AS url FROM ok
)
SELECT film_id, title,
  CASE WHEN regexp_full_match(r, '\s*[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\s*') THEN
    CAST(try_strptime(regexp_extract(r, '([0-9]{4})', 1) || '-' ||
      list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                    lower(regexp_extract(r, '-([A-Za-z]{3})-', 1)))::VARCHAR || '-' ||
      regexp_extract(r, '^\s*([0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS release_date,
  CASE WHEN regexp_full_match(v, '\s*[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\s*') THEN
    CAST(try_strptime(regexp_extract(v, '([0-9]{4})', 1) || '-' ||
      list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                    lower(regexp_extract(v, '-([A-Za-z]{3})-', 1)))::VARCHAR || '-' ||
      regexp_extract(v, '^\s*([0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS video_release_date,
  nullif(url, '') AS url
FROM d
