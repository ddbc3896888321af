-- Each rating with the newest viewer version made by then, or else the viewer's oldest.
SELECT r.rating_id, r.viewer_id, r.film_id, r.rating, r.rated_at, v.gender, v.zip_code, v.age, v.occupation, v.last_modified
FROM rating_rows r LEFT JOIN viewer_rows v USING (viewer_id)
QUALIFY row_number() OVER (PARTITION BY r.rating_id ORDER BY v.last_modified <= r.rated_at DESC,
  CASE WHEN v.last_modified <= r.rated_at THEN v.last_modified END DESC, v.last_modified,
  v.zip_code DESC NULLS LAST, v.occupation DESC NULLS LAST, v.age DESC NULLS LAST, v.gender DESC NULLS LAST) = 1
