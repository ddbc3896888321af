-- Films with at least one flagged, named genre, with genre names sorted ascending.
WITH f AS (
  SELECT line_no, string_split(line, '|') AS p FROM catalog_files WHERE file = 'items'
), ok AS (
  SELECT p, CAST(p[1] AS INTEGER) AS film_id FROM f
  WHERE len(p) >= 24 AND regexp_full_match(p[1], '[+-]?[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY CAST(p[1] AS INTEGER) ORDER BY line_no) = 1
), bridge AS (
  SELECT film_id, (g - 1) AS genre_id FROM ok, range(1, 20) t(g) WHERE p[5 + g] = '1'
), genres AS (
  SELECT string_split(line, '|')[1] AS name, CAST(string_split(line, '|')[2] AS INTEGER) AS genre_id
  FROM catalog_files WHERE file = 'genres' AND regexp_full_match(coalesce(string_split(line, '|')[2], ''), '[+-]?[0-9]+')
), named AS (
  SELECT film_id, list_sort(list(name)) AS genres FROM bridge JOIN genres USING (genre_id) GROUP BY film_id
), films AS (
  SELECT film_id, p[2] AS title, p[3] AS r, p[4] AS v, nullif(p[5], '') AS url FROM ok
)
SELECT f.film_id, f.title,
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
  f.url, n.genres
FROM films f JOIN named n USING (film_id)
