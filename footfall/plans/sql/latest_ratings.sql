-- Newest rating per (viewer, film): greatest rated_at, ties to the greatest rating_id.
SELECT rating_id, viewer_id, film_id, rating, rated_at,
       year(rated_at) AS year, month(rated_at) AS month, day(rated_at) AS day
FROM rating_rows
QUALIFY row_number() OVER (PARTITION BY viewer_id, film_id ORDER BY rated_at DESC, rating_id DESC) = 1
