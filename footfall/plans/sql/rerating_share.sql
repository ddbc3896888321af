-- Viewers who rated a film twice or more between 2025-12-28 and 2026-03-28 (dates inclusive), over all viewers.
WITH r AS (
  SELECT count(DISTINCT viewer_id) AS rerating_viewers FROM (
    SELECT viewer_id FROM rating_rows
    WHERE CAST(rated_at AS DATE) BETWEEN DATE '2025-12-28' AND DATE '2026-03-28'
    GROUP BY viewer_id, film_id HAVING count(*) >= 2)
), a AS (SELECT count(DISTINCT viewer_id) AS all_viewers FROM viewer_rows)
SELECT rerating_viewers, all_viewers,
  CASE WHEN all_viewers > 0 THEN ((200 * rerating_viewers + all_viewers) // (2 * all_viewers)) / 100.0 END AS share
FROM r, a
