-- (film, genre id) for each flag exactly '1' among fields 6..24 of the first accepted line per id.
WITH f AS (
  SELECT line_no, string_split(line, '|') AS p FROM catalog_files WHERE file = 'items'
), ok AS (
  SELECT p, CAST(p[1] AS INTEGER) AS film_id FROM f
  WHERE len(p) >= 24 AND regexp_full_match(p[1], '[+-]?[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY CAST(p[1] AS INTEGER) ORDER BY line_no) = 1
)
SELECT film_id, (g - 1)::INTEGER AS genre_id FROM ok, range(1, 20) t(g)
WHERE p[5 + g] = '1'
