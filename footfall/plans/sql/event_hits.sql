-- Valid event hits: category, action, label, value (0 when missing), page and host.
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
  SELECT r.id, r.f,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'pvid') AS page_view_id,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsuid') AS user_id,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'eca') AS category,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'eac') AS action,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'ela') AS label,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'eva') AS eva,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsurl') AS page_url,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsorurl') AS gsorurl,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsourl') AS gsourl,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gstl') AS page_title,
    string_split(r.f[6], '&') AS pc
  FROM routed r WHERE status = 'valid' AND command = 'ev'
), s AS (
  SELECT *, CASE WHEN strpos(pc[3], '=') > 0 THEN substr(pc[3], strpos(pc[3], '=') + 1) END AS site FROM h
), v AS (
  SELECT *, CASE WHEN strpos(site, '-') > 0 THEN substr(site, strpos(site, '-') + 1) ELSE site END AS pid FROM s
), u AS (
  SELECT *, CASE WHEN strpos(page_url, '://') > 0 THEN substr(page_url, strpos(page_url, '://') + 3) END AS after_
  FROM v
), u2 AS (
  SELECT *, CASE WHEN after_ IS NOT NULL THEN regexp_extract(after_, '^([^/?#]*)', 1) END AS page_domain,
         CASE WHEN after_ IS NOT NULL THEN substr(after_, length(regexp_extract(after_, '^([^/?#]*)', 1)) + 1)
              ELSE page_url END AS rest_
  FROM u
), u3 AS (
  SELECT *, substr(rest_, length(regexp_extract(rest_, '^([^?#]*)', 1)) + 1) AS tail_ FROM u2
), u4 AS (
  SELECT *, CASE WHEN starts_with(tail_, '#') AND strpos(tail_, '?') > 0 THEN substr(tail_, strpos(tail_, '?') + 1)
                 WHEN starts_with(tail_, '?') THEN regexp_extract(tail_, '^\?([^#]*)', 1) END AS page_query
  FROM u3
)
SELECT
  page_view_id, user_id,
  CASE WHEN regexp_full_match(pid, '[+-]?[0-9]+') THEN TRY_CAST(pid AS INTEGER) END AS profile_id,
  try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') AS server_time,
  category, action, label,
  CASE WHEN eva IS NULL THEN 0.0
       WHEN regexp_full_match(trim(eva), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(eva) AS DOUBLE) END AS event_value,
  page_url, coalesce(gsorurl, gsourl) AS page_original_url, page_title, page_domain AS host_domain
FROM u4
