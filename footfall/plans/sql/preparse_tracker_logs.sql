-- Hit lines (10+ space-separated fields) split into typed pre-parsed columns.
WITH l AS (
  SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM tracker_lines WHERE NOT starts_with(line, '#')
), ok AS (
  SELECT f, string_split(f[6], '&') AS pc, try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') AS ts
  FROM l WHERE len(f) >= 10
), s AS (
  SELECT *, CASE WHEN strpos(pc[3], '=') > 0 THEN substr(pc[3], strpos(pc[3], '=') + 1) END AS site FROM ok
), v AS (
  SELECT *, CASE WHEN strpos(site, '-') > 0 THEN substr(site, strpos(site, '-') + 1) ELSE site END AS pid FROM s
)
SELECT f[1] || ' ' || f[2] AS server_time, f[3] AS server_ip, f[4] AS method, f[5] AS uri_stem, f[6] AS query_string,
  CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS server_port,
  f[9] AS client_ip, replace(f[10], '+', ' ') AS user_agent,
  CASE WHEN strpos(pc[2], '=') > 0 THEN substr(pc[2], strpos(pc[2], '=') + 1) END AS command,
  CASE WHEN regexp_full_match(pid, '[+-]?[0-9]+') THEN TRY_CAST(pid AS INTEGER) END AS profile_id,
  year(ts) AS year, CAST(strftime(ts, '%Y%m') AS INTEGER) AS month, CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS day
FROM v
