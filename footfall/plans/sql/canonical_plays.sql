-- Play lines with misspelt artist ids replaced once by their canonical id.
WITH aliases AS (
  SELECT CAST(split_part(line, chr(9), 1) AS INTEGER) AS bad_id,
         arg_min(CAST(split_part(line, chr(9), 2) AS INTEGER), line_no) AS good_id
  FROM artist_files WHERE file = 'aliases'
    AND regexp_full_match(split_part(line, chr(9), 1), '[+-]?[0-9]+')
    AND regexp_full_match(split_part(line, chr(9), 2), '[+-]?[0-9]+')
    AND TRY_CAST(split_part(line, chr(9), 1) AS INTEGER) IS NOT NULL
    AND TRY_CAST(split_part(line, chr(9), 2) AS INTEGER) IS NOT NULL
  GROUP BY 1
), plays AS (
  SELECT CAST(string_split(line, ' ')[1] AS BIGINT) AS user_id, CAST(string_split(line, ' ')[2] AS INTEGER) AS artist_id,
         CAST(string_split(line, ' ')[3] AS INTEGER) AS play_count
  FROM play_lines WHERE len(string_split(line, ' ')) = 3
    AND regexp_full_match(string_split(line, ' ')[1], '[+-]?[0-9]+')
    AND regexp_full_match(string_split(line, ' ')[2], '[+-]?[0-9]+')
    AND regexp_full_match(string_split(line, ' ')[3], '[+-]?[0-9]+')
    AND TRY_CAST(string_split(line, ' ')[1] AS BIGINT) IS NOT NULL
    AND TRY_CAST(string_split(line, ' ')[2] AS INTEGER) IS NOT NULL
    AND TRY_CAST(string_split(line, ' ')[3] AS INTEGER) IS NOT NULL
), canon AS (
  SELECT p.user_id, coalesce(a.good_id, p.artist_id) AS artist_id, p.play_count
  FROM plays p LEFT JOIN aliases a ON p.artist_id = a.bad_id
)
SELECT user_id, artist_id, play_count FROM canon
