-- Every pair of datasets that one or more edges connect.
-- uses: clean_edges
WITH RECURSIVE paths AS (
  FROM clean_edges
  UNION
  SELECT paths.src, e.dst FROM paths JOIN clean_edges e ON e.src = paths.dst
)
FROM paths
