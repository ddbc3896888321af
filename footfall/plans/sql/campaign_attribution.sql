-- utm campaign fields of each valid page view's URL and whether any is present.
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
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsurl') AS page_url,
    (SELECT d FROM params p WHERE p.id = r.id AND p.k = 'gsref') AS referrer_url,
    string_split(r.f[6], '&') AS pc
  FROM routed r WHERE status = 'valid' AND command = 'pv'
), s AS (
  SELECT *, CASE WHEN strpos(pc[3], '=') > 0 THEN substr(pc[3], strpos(pc[3], '=') + 1) END AS site FROM h
), v AS (
  SELECT *, CASE WHEN strpos(site, '-') > 0 THEN substr(site, strpos(site, '-') + 1) ELSE site END AS pid FROM s
)
, pg1 AS (
  SELECT *, CASE WHEN strpos(page_url, '://') > 0 THEN substr(page_url, strpos(page_url, '://') + 3) END AS pg_after FROM v
), pg2 AS (
  SELECT *, CASE WHEN pg_after IS NOT NULL THEN regexp_extract(pg_after, '^([^/?#]*)', 1) END AS pg_domain,
         CASE WHEN pg_after IS NOT NULL THEN substr(pg_after, length(regexp_extract(pg_after, '^([^/?#]*)', 1)) + 1)
              ELSE page_url END AS pg_rest
  FROM pg1
), pg3 AS (
  SELECT *, substr(pg_rest, length(regexp_extract(pg_rest, '^([^?#]*)', 1)) + 1) AS pg_tail FROM pg2
), pg4 AS (
  SELECT *, CASE WHEN starts_with(pg_tail, '#') AND strpos(pg_tail, '?') > 0 THEN substr(pg_tail, strpos(pg_tail, '?') + 1)
                 WHEN starts_with(pg_tail, '?') THEN regexp_extract(pg_tail, '^\?([^#]*)', 1) END AS pg_query
  FROM pg3
), qpieces AS (
  SELECT x.id, t.pos, t.p FROM pg4 x, unnest(string_split(rtrim(x.pg_query, '&'), '&')) WITH ORDINALITY AS t(p, pos)
  WHERE x.pg_query IS NOT NULL
), qpairs AS (
  SELECT id, pos, string_split(rtrim(p, '='), '=') AS parts, p FROM qpieces
), qlast AS (
  SELECT id, parts[1] AS k, arg_max(coalesce(parts[2], ''), pos) AS v FROM qpairs
  WHERE NOT (length(p) > 0 AND length(rtrim(p, '=')) = 0) AND len(parts) IN (1, 2) GROUP BY id, parts[1]
), camp AS (
  SELECT x.*, (SELECT CASE WHEN lower(trim(v)) NOT IN ('', '-', 'null') THEN v END FROM qlast q WHERE q.id = x.id AND q.k = 'utm_campaign') AS ad_campaign,
    (SELECT CASE WHEN lower(trim(v)) NOT IN ('', '-', 'null') THEN v END FROM qlast q WHERE q.id = x.id AND q.k = 'utm_medium') AS ad_medium,
    (SELECT CASE WHEN lower(trim(v)) NOT IN ('', '-', 'null') THEN v END FROM qlast q WHERE q.id = x.id AND q.k = 'utm_content') AS ad_content,
    (SELECT CASE WHEN lower(trim(v)) NOT IN ('', '-', 'null') THEN v END FROM qlast q WHERE q.id = x.id AND q.k = 'utm_channel') AS ad_channel,
    (SELECT CASE WHEN lower(trim(v)) NOT IN ('', '-', 'null') THEN v END FROM qlast q WHERE q.id = x.id AND q.k = 'utm_term') AS ad_keywords,
    (SELECT CASE WHEN lower(trim(v)) NOT IN ('', '-', 'null') THEN v END FROM qlast q WHERE q.id = x.id AND q.k = 'utm_source') AS ad_source,
    (SELECT CASE WHEN lower(trim(v)) NOT IN ('', '-', 'null') THEN v END FROM qlast q WHERE q.id = x.id AND q.k = 'utm_adgroup') AS ad_group
  FROM pg4 x
)
SELECT page_view_id, page_url, ad_campaign, ad_medium, ad_content, ad_channel, ad_keywords, ad_source, ad_group, coalesce(ad_campaign IS NOT NULL OR ad_medium IS NOT NULL OR ad_content IS NOT NULL OR ad_channel IS NOT NULL OR ad_keywords IS NOT NULL OR ad_source IS NOT NULL OR ad_group IS NOT NULL, false) AS is_paid FROM camp
