-- uses: clean_edges, clean_models, all_paths
-- A shortest path has at most as many edges as its source reaches datasets, which ends the walk.
WITH RECURSIVE sources AS (
  SELECT src AS source_name, count(*) AS reach
  FROM all_paths
  WHERE src NOT IN (SELECT dst FROM clean_edges) AND src NOT IN (FROM clean_models)
  GROUP BY ALL
), walks AS (
  SELECT source_name, reach, source_name AS node, 0 AS hops FROM sources
  UNION
  SELECT source_name, reach, dst, hops + 1
  FROM walks JOIN clean_edges ON src = node
  WHERE hops < reach
)
SELECT model_name, source_name, min(hops) AS hops
FROM walks JOIN clean_models ON model_name = node
GROUP BY ALL
