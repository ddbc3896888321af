-- Mean latest rating per film, half up to one decimal, in integer arithmetic.
WITH latest AS (
  SELECT film_id, rating FROM rating_rows
  QUALIFY row_number() OVER (PARTITION BY viewer_id, film_id ORDER BY rated_at DESC, rating_id DESC) = 1
)
SELECT film_id, ((20 * sum(rating) + count(*)) // (2 * count(*))) / 10.0 AS rating
FROM latest GROUP BY film_id
