-- Valid mouse-click hits with click position and clamped link geometry.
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
, mc AS (
  SELECT r.id, r.f,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'pvid') AS page_view_id,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsuid') AS user_id,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsmcurl') AS click_url,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsorurl') AS original_url,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gstl') AS page_title,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsscr') AS screen_resolution,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'pageVersion') AS page_version,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'lt') AS link_text,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'lk') AS link_url,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gssn') AS gssn,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsmcoffsetx') AS cx,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsmcoffsety') AS cy,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 're') AS re,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'lx') AS lx,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'ly') AS ly,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'lw') AS lw,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'lh') AS lh,
    string_split(r.f[6], '&') AS pc
  FROM routed r WHERE status = 'valid' AND command = 'mc'
), s AS (
  SELECT *, CASE WHEN strpos(pc[3], '=') > 0 THEN substr(pc[3], strpos(pc[3], '=') + 1) END AS site FROM mc
), v AS (
  SELECT *, CASE WHEN strpos(site, '-') > 0 THEN substr(site, strpos(site, '-') + 1) ELSE site END AS pid FROM s
)
SELECT page_view_id, user_id,
  CASE WHEN regexp_full_match(pid, '[+-]?[0-9]+') THEN TRY_CAST(pid AS INTEGER) END AS profile_id,
  try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') AS server_time,
  click_url, original_url, page_title, screen_resolution, page_version, link_text, link_url,
  CASE WHEN regexp_full_match(gssn, '[+-]?[0-9]+') THEN TRY_CAST(gssn AS INTEGER) END AS snapshot_id,
  CASE WHEN regexp_full_match(cx, '[+-]?[0-9]+') THEN TRY_CAST(cx AS INTEGER) END AS click_x,
  CASE WHEN regexp_full_match(cy, '[+-]?[0-9]+') THEN TRY_CAST(cy AS INTEGER) END AS click_y,
  CASE WHEN re IS NULL THEN 0 WHEN regexp_full_match(re, '[+-]?[0-9]+') THEN TRY_CAST(re AS INTEGER) END AS region,
  CASE WHEN CASE WHEN lx IS NULL THEN 0 WHEN regexp_full_match(lx, '[+-]?[0-9]+') THEN TRY_CAST(lx AS INTEGER) END IS NOT NULL THEN least(greatest(CASE WHEN lx IS NULL THEN 0 WHEN regexp_full_match(lx, '[+-]?[0-9]+') THEN TRY_CAST(lx AS INTEGER) END, -10000), 10000) END AS link_x,
  CASE WHEN CASE WHEN ly IS NULL THEN 0 WHEN regexp_full_match(ly, '[+-]?[0-9]+') THEN TRY_CAST(ly AS INTEGER) END IS NOT NULL THEN least(greatest(CASE WHEN ly IS NULL THEN 0 WHEN regexp_full_match(ly, '[+-]?[0-9]+') THEN TRY_CAST(ly AS INTEGER) END, 0), 100000) END AS link_y,
  CASE WHEN lw IS NULL THEN 0 WHEN regexp_full_match(lw, '[+-]?[0-9]+') THEN TRY_CAST(lw AS INTEGER) END AS link_width,
  CASE WHEN lh IS NULL THEN 0 WHEN regexp_full_match(lh, '[+-]?[0-9]+') THEN TRY_CAST(lh AS INTEGER) END AS link_height,
  (link_url IS NOT NULL OR link_text IS NOT NULL) AS is_link_clicked
FROM v
