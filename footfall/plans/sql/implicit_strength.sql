-- Each rating as an implicit strength (rating - 2.5) and a binary label.
SELECT rating_id, viewer_id, film_id, rating - 2.5 AS strength, CASE WHEN rating - 2.5 > 0 THEN 1 ELSE 0 END AS label
FROM rating_rows
