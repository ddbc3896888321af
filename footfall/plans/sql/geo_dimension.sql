-- Disjoint IP ranges with their location and region names; malformed and overlapping blocks left out.
WITH b AS (
  SELECT line_no, string_split(replace(line, '"', ''), ',') AS f FROM geo_files
  WHERE file = 'blocks' AND NOT starts_with(line, '#')
), parsed AS (
  SELECT line_no,
    CASE WHEN len(f) = 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS start_ip,
    CASE WHEN len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS end_ip,
    CASE WHEN len(f) = 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS location_id
  FROM b
), kept AS (
  SELECT * FROM parsed WHERE start_ip IS NOT NULL AND end_ip IS NOT NULL AND location_id IS NOT NULL AND start_ip <= end_ip
), clean AS (
  SELECT * FROM kept k WHERE NOT EXISTS (
    SELECT 1 FROM kept o WHERE o.line_no <> k.line_no AND o.start_ip <= k.end_ip AND k.start_ip <= o.end_ip)
), lf AS (
  SELECT line_no, string_split(replace(line, '"', ''), ',') AS f FROM geo_files
  WHERE file = 'locations' AND NOT starts_with(line, '#')
), locs AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS location_id,
    arg_min(nullif(f[2], ''), line_no) AS country, arg_min(nullif(f[3], ''), line_no) AS region_code,
    arg_min(nullif(f[4], ''), line_no) AS city, arg_min(nullif(f[5], ''), line_no) AS postal_code,
    arg_min(CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[6]) AS DOUBLE) END, line_no) AS latitude,
    arg_min(CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[7]) AS DOUBLE) END, line_no) AS longitude
  FROM lf WHERE regexp_full_match(f[1], '[+-]?[0-9]+') GROUP BY 1
), rf AS (
  SELECT line_no, string_split(replace(line, '"', ''), ',') AS f FROM geo_files
  WHERE file = 'regions' AND NOT starts_with(line, '#')
), regions AS (
  SELECT nullif(f[1], '') AS country, nullif(f[2], '') AS region_code, arg_min(nullif(f[3], ''), line_no) AS region_name
  FROM rf WHERE nullif(f[1], '') IS NOT NULL AND nullif(f[2], '') IS NOT NULL GROUP BY 1, 2
), dim AS (
  SELECT c.start_ip, c.end_ip, c.location_id, l.country, l.region_code, r.region_name, l.city, l.postal_code,
         l.latitude, l.longitude
  FROM clean c LEFT JOIN locs l USING (location_id)
  LEFT JOIN regions r ON r.country = l.country AND r.region_code = l.region_code
)
SELECT * FROM dim
