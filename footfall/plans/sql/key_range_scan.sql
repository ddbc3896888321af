-- Keyed viewers with 1 <= viewer_id < 1001, projected to gender and age.
SELECT viewer_id, gender, age FROM (
  SELECT * FROM viewer_rows
  QUALIFY row_number() OVER (PARTITION BY viewer_id ORDER BY last_modified DESC, zip_code DESC NULLS LAST,
                              occupation DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST) = 1
) WHERE viewer_id >= 1 AND viewer_id < 1001
