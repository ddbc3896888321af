-- Films whose best rating in the ISO week of 2026-03-25 beats every earlier rating (0 if none).
WITH b AS (SELECT TIMESTAMPTZ '2026-03-23 00:00:00+00' AS ws, TIMESTAMPTZ '2026-03-30 00:00:00+00' AS we)
SELECT film_id, week_max, baseline_max FROM (
  SELECT film_id,
         max(CASE WHEN rated_at >= ws AND rated_at < we THEN rating END) AS week_max,
         coalesce(max(CASE WHEN rated_at < ws THEN rating END), 0) AS baseline_max
  FROM rating_rows, b GROUP BY film_id
) WHERE week_max IS NOT NULL AND week_max > baseline_max
