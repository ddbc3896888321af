-- Every staged rating row with the calendar parts of rated_at.
SELECT rating_id, viewer_id, film_id, rating, rated_at,
       year(rated_at) AS year, month(rated_at) AS month, day(rated_at) AS day
FROM rating_rows
