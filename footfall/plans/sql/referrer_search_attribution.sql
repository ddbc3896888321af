-- Referrer parts and the search engine and keyword of the first matching rule, per valid page view.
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
), ra AS (
  SELECT *, strpos(referrer_url, '://') > 0 AS r_has,
    CASE WHEN strpos(referrer_url, '://') > 0 THEN substr(referrer_url, 1, strpos(referrer_url, '://') - 1) END AS r_scheme,
    CASE WHEN strpos(referrer_url, '://') > 0 THEN substr(referrer_url, strpos(referrer_url, '://') + 3) END AS r_after
  FROM h
), rb AS (
  SELECT *, CASE WHEN r_has THEN regexp_extract(r_after, '^([^/?#]*)', 1) END AS r_domain FROM ra
), rc AS (
  SELECT *, CASE WHEN r_has THEN substr(r_after, length(r_domain) + 1) ELSE referrer_url END AS r_rest FROM rb
), rd AS (
  SELECT *, regexp_extract(r_rest, '^([^?#]*)', 1) AS r_raw FROM rc
), re AS (
  SELECT *, substr(r_rest, length(r_raw) + 1) AS r_tail, string_split(r_raw, '/') AS r_segs FROM rd
), rf AS (
  SELECT *,
    CASE WHEN starts_with(r_tail, '#') AND strpos(r_tail, '?') > 0 THEN substr(r_tail, strpos(r_tail, '?') + 1)
         WHEN starts_with(r_tail, '?') THEN regexp_extract(r_tail, '^\?([^#]*)', 1) END AS r_query,
    CASE WHEN starts_with(r_tail, '#') THEN regexp_extract(r_tail, '^#([^?]*)', 1)
         WHEN starts_with(r_tail, '?') AND strpos(r_tail, '#') > 0 THEN substr(r_tail, strpos(r_tail, '#') + 1)
         END AS r_fragment,
    CASE WHEN contains(r_raw, '/.') OR starts_with(r_raw, '.') THEN
      r_segs[1] || '/' || array_to_string(
        list_reduce(list_slice(r_segs, 2, len(r_segs)),
          lambda acc, x: CASE WHEN x = '.' THEN acc
                              WHEN x = '..' THEN (CASE WHEN len(acc) = 0 THEN acc ELSE list_slice(acc, 1, len(acc) - 1) END)
                              ELSE list_append(acc, x) END, []::VARCHAR[])
        || CASE WHEN r_segs[-1] IN ('.', '..') THEN [''] ELSE []::VARCHAR[] END, '/')
    ELSE r_raw END AS r_path
  FROM re
), rq AS (
  SELECT x.referrer_url AS _u, t.pos, t.p FROM (SELECT DISTINCT referrer_url, r_query FROM rf WHERE r_query IS NOT NULL) x,
    unnest(string_split(rtrim(x.r_query, '&'), '&')) WITH ORDINALITY AS t(p, pos)
), rqp AS (
  SELECT _u, pos, p, string_split(rtrim(p, '='), '=') AS ps FROM rq
), rql AS (
  SELECT _u, ps[1] AS k, arg_max(coalesce(ps[2], ''), pos) AS v FROM rqp
  WHERE NOT (length(p) > 0 AND length(rtrim(p, '=')) = 0) AND len(ps) IN (1, 2) GROUP BY _u, ps[1]
), rqm AS (
  SELECT _u, map(list(k ORDER BY k), list(v ORDER BY k)) AS m FROM rql GROUP BY _u
), rg AS (
  SELECT f.*, CASE WHEN f.r_query IS NOT NULL THEN coalesce(qm.m, MAP {}) END AS r_params,
    f.r_scheme || '://' || f.r_domain || f.r_path AS r_without_query
  FROM rf f LEFT JOIN rqm qm ON qm._u = f.referrer_url
), matched AS (
  SELECT g.id, arg_min(s.engine, s.priority) AS engine, arg_min(s.keyword_key, s.priority) AS kkey,
         min(s.priority) AS pr
  FROM rg g JOIN search_rules s ON regexp_matches(g.r_without_query, s.pattern)
    AND (s.keyword_key IS NULL OR map_contains(g.r_params, s.keyword_key))
  GROUP BY g.id
), eng AS (
  SELECT g.*, m.engine AS search_engine,
    CASE WHEN m.kkey IS NOT NULL AND lower(trim(g.r_params[m.kkey])) NOT IN ('', '-', 'null') THEN g.r_params[m.kkey] END AS keyword
  FROM rg g LEFT JOIN matched m USING (id)
)
SELECT page_view_id, referrer_url, r_domain AS referrer_domain, r_query AS referrer_query, search_engine, keyword FROM eng
