-- Each viewer row with the zero-based position of its occupation in the list, -1 when unlisted.
WITH occ AS (
  SELECT line AS occupation, min(line_no) - 1 AS occupation_id FROM catalog_files
  WHERE file = 'occupations' GROUP BY line
)
SELECT v.viewer_id, v.occupation, v.last_modified, coalesce(o.occupation_id, -1)::INTEGER AS occupation_id
FROM viewer_rows v LEFT JOIN occ o ON v.occupation = o.occupation
