-- Parts of every distinct decoded page URL of valid page views.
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
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsurl') AS page_url,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsref') AS referrer_url
  FROM routed r WHERE status = 'valid' AND command = 'pv'
), urls AS (SELECT DISTINCT page_url FROM h WHERE page_url IS NOT NULL), ua AS (
  SELECT *, strpos(page_url, '://') > 0 AS u_has,
    CASE WHEN strpos(page_url, '://') > 0 THEN substr(page_url, 1, strpos(page_url, '://') - 1) END AS u_scheme,
    CASE WHEN strpos(page_url, '://') > 0 THEN substr(page_url, strpos(page_url, '://') + 3) END AS u_after
  FROM urls
), ub AS (
  SELECT *, CASE WHEN u_has THEN regexp_extract(u_after, '^([^/?#]*)', 1) END AS u_domain FROM ua
), uc AS (
  SELECT *, CASE WHEN u_has THEN substr(u_after, length(u_domain) + 1) ELSE page_url END AS u_rest FROM ub
), ud AS (
  SELECT *, regexp_extract(u_rest, '^([^?#]*)', 1) AS u_raw FROM uc
), ue AS (
  SELECT *, substr(u_rest, length(u_raw) + 1) AS u_tail, string_split(u_raw, '/') AS u_segs FROM ud
), uf AS (
  SELECT *,
    CASE WHEN starts_with(u_tail, '#') AND strpos(u_tail, '?') > 0 THEN substr(u_tail, strpos(u_tail, '?') + 1)
         WHEN starts_with(u_tail, '?') THEN regexp_extract(u_tail, '^\?([^#]*)', 1) END AS u_query,
    CASE WHEN starts_with(u_tail, '#') THEN regexp_extract(u_tail, '^#([^?]*)', 1)
         WHEN starts_with(u_tail, '?') AND strpos(u_tail, '#') > 0 THEN substr(u_tail, strpos(u_tail, '#') + 1)
         END AS u_fragment,
    CASE WHEN contains(u_raw, '/.') OR starts_with(u_raw, '.') THEN
      u_segs[1] || '/' || array_to_string(
        list_reduce(list_slice(u_segs, 2, len(u_segs)),
          lambda acc, x: CASE WHEN x = '.' THEN acc
                              WHEN x = '..' THEN (CASE WHEN len(acc) = 0 THEN acc ELSE list_slice(acc, 1, len(acc) - 1) END)
                              ELSE list_append(acc, x) END, []::VARCHAR[])
        || CASE WHEN u_segs[-1] IN ('.', '..') THEN [''] ELSE []::VARCHAR[] END, '/')
    ELSE u_raw END AS u_path
  FROM ue
), uq AS (
  SELECT x.page_url AS _u, t.pos, t.p FROM (SELECT DISTINCT page_url, u_query FROM uf WHERE u_query IS NOT NULL) x,
    unnest(string_split(rtrim(x.u_query, '&'), '&')) WITH ORDINALITY AS t(p, pos)
), uqp AS (
  SELECT _u, pos, p, string_split(rtrim(p, '='), '=') AS ps FROM uq
), uql AS (
  SELECT _u, ps[1] AS k, arg_max(coalesce(ps[2], ''), pos) AS v FROM uqp
  WHERE NOT (length(p) > 0 AND length(rtrim(p, '=')) = 0) AND len(ps) IN (1, 2) GROUP BY _u, ps[1]
), uqm AS (
  SELECT _u, map(list(k ORDER BY k), list(v ORDER BY k)) AS m FROM uql GROUP BY _u
), ug AS (
  SELECT f.*, CASE WHEN f.u_query IS NOT NULL THEN coalesce(qm.m, MAP {}) END AS u_params,
    f.u_scheme || '://' || f.u_domain || f.u_path AS u_without_query
  FROM uf f LEFT JOIN uqm qm ON qm._u = f.page_url
)
SELECT page_url AS url, u_scheme AS scheme, u_domain AS domain, u_path AS path, u_query AS query,
  u_fragment AS fragment, u_params AS params, u_without_query AS url_without_query,
  u_path || coalesce('?' || u_query, '') || coalesce('#' || u_fragment, '') AS path_query_fragment
FROM ug
