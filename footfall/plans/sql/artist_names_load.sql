-- Artist ids and names split at the first tab, names trimmed.
WITH x AS (SELECT 1)
, names AS (
  SELECT CAST(split_part(line, chr(9), 1) AS INTEGER) AS artist_id,
         regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^\s+|\s+$', '', 'g') AS name
  FROM artist_files WHERE file = 'names' AND strpos(line, chr(9)) > 0
    AND regexp_full_match(split_part(line, chr(9), 1), '[+-]?[0-9]+')
    AND TRY_CAST(split_part(line, chr(9), 1) AS INTEGER) IS NOT NULL
)
SELECT artist_id, name FROM names
