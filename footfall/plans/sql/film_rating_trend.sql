-- Per film and day with ratings: each viewer's latest rating by the end of that day, counted and averaged.
WITH days AS (
  SELECT film_id, rated_at::DATE AS day, count(*) AS new_rating_count FROM rating_rows GROUP BY ALL
), latest AS (
  SELECT d.film_id, d.day, d.new_rating_count, r.rating
  FROM days d JOIN rating_rows r ON r.film_id = d.film_id AND r.rated_at::DATE <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.film_id, d.day, r.viewer_id ORDER BY r.rated_at DESC, r.rating_id DESC) = 1
)
SELECT film_id, day, new_rating_count, count(*) AS viewer_count, avg(rating) AS average_rating
FROM latest GROUP BY film_id, day, new_rating_count
