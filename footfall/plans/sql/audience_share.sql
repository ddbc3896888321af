-- Of latest ratings >= 3 of films titled like film 7, by existing viewers: share of women aged 21-30.
WITH f AS (
  SELECT line_no, string_split(line, '|') AS p FROM catalog_files WHERE file = 'items'
), films AS (
  SELECT CAST(p[1] AS INTEGER) AS film_id, p[2] AS title FROM f
  WHERE len(p) >= 24 AND regexp_full_match(p[1], '[+-]?[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY CAST(p[1] AS INTEGER) ORDER BY line_no) = 1
), titled AS (
  SELECT film_id FROM films WHERE title IN (SELECT title FROM films WHERE film_id = 7)
), latest AS (
  SELECT * FROM rating_rows
  QUALIFY row_number() OVER (PARTITION BY viewer_id, film_id ORDER BY rated_at DESC, rating_id DESC) = 1
), cur AS (
  SELECT * FROM viewer_rows
  QUALIFY row_number() OVER (PARTITION BY viewer_id ORDER BY last_modified DESC, zip_code DESC NULLS LAST,
                              occupation DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST) = 1
), a AS (
  SELECT count(*) AS audience,
         count(*) FILTER (WHERE c.gender = 'F' AND c.age BETWEEN 21 AND 30) AS segment
  FROM latest l JOIN titled t USING (film_id) JOIN cur c USING (viewer_id) WHERE l.rating >= 3
)
SELECT audience, segment,
  CASE WHEN audience > 0 THEN ((200 * segment + audience) // (2 * audience)) / 100.0 END AS share FROM a
