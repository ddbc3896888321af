-- Latest viewer versions whose occupation is listed, with the occupation's id.
WITH occ AS (
  SELECT line AS occupation, min(line_no) - 1 AS occupation_id FROM catalog_files
  WHERE file = 'occupations' GROUP BY line
), cur AS (
  SELECT * FROM viewer_rows
  QUALIFY row_number() OVER (PARTITION BY viewer_id ORDER BY last_modified DESC, zip_code DESC NULLS LAST,
                              occupation DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST) = 1
)
SELECT c.viewer_id, c.gender, c.zip_code, c.age, c.occupation, o.occupation_id::INTEGER AS occupation_id, c.last_modified
FROM cur c JOIN occ o ON c.occupation = o.occupation
