-- Hour, Chinese weekday name, month and Sunday-based week of each hit line with a valid time.
WITH rows_ AS (
  SELECT row_number() OVER () AS id, log_file, line,
         string_split(regexp_replace(line, ' +$', ''), ' ') AS f
  FROM tracker_lines WHERE NOT starts_with(line, '#')
), pieces AS (
  SELECT r.id, t.pos, t.p FROM rows_ r, unnest(string_split(r.f[6], '&')) WITH ORDINALITY AS t(p, pos)
  WHERE len(r.f) >= 10
), pairs AS (
  SELECT id, pos, split_part(p, '=', 1) AS k, rtrim(substr(p, strpos(p, '=') + 1), '=') AS v
  FROM pieces WHERE strpos(p, '=') > 0
), last_ AS (
  SELECT id, k, arg_max(v, pos) AS v FROM pairs WHERE length(v) > 0 AND NOT contains(v, '=') GROUP BY id, k
), dec1 AS (
  SELECT id, k, CASE
    WHEN NOT contains(regexp_replace(v, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN try(url_decode(replace(v, '+', ' ')))
    WHEN length(v) >= 2 AND substr(v, length(v) - 1, 1) = '%'
         AND NOT contains(regexp_replace(substr(v, 1, length(v) - 2), '%[0-9A-Fa-f]{2}', '', 'g'), '%')
      THEN try(url_decode(replace(substr(v, 1, length(v) - 2), '+', ' '))) END AS d
  FROM last_
), dec2 AS (
  SELECT id, k, CASE WHEN strpos(d, '%') > 1 THEN CASE
    WHEN NOT contains(regexp_replace(d, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN try(url_decode(replace(d, '+', ' ')))
    WHEN length(d) >= 2 AND substr(d, length(d) - 1, 1) = '%'
         AND NOT contains(regexp_replace(substr(d, 1, length(d) - 2), '%[0-9A-Fa-f]{2}', '', 'g'), '%')
      THEN try(url_decode(replace(substr(d, 1, length(d) - 2), '+', ' '))) END
    ELSE d END AS d
  FROM dec1
), params AS (
  SELECT id, k, d FROM dec2 WHERE d IS NOT NULL AND lower(trim(d)) NOT IN ('', '-', 'null')
), hits AS (
  SELECT r.id, r.log_file, r.line, r.f, len(r.f) >= 10 AS well_formed,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gscmd') AS command
  FROM rows_ r
), routed AS (
  SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                 WHEN command IS NULL OR command NOT IN ('pv', 'ev', 'mc', 'hb') THEN 'not_enabled'
                 ELSE 'valid' END AS status
  FROM hits
)
, h AS (
  SELECT r.id, r.f, try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') AS server_time,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'pvid') AS page_view_id
  FROM routed r WHERE r.well_formed
)
SELECT server_time, page_view_id, hour(server_time) AS hour_of_day,
  ['星期日', '星期一', '星期二', '星期三', '星期四', '星期五', '星期六'][dayofweek(server_time) + 1] AS day_of_week,
  month(server_time) AS month_of_year,
  CAST(floor((dayofyear(CAST(server_time AS DATE) - dayofweek(server_time)::INTEGER) - 1) / 7) + 1 AS INTEGER) AS week_of_year
FROM h WHERE server_time IS NOT NULL
