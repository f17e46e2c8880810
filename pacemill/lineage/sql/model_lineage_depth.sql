-- uses: clean_edges, clean_models, all_paths
WITH RECURSIVE cyclic AS (
  SELECT src FROM all_paths WHERE src = dst
), endless AS (
  SELECT dst FROM all_paths JOIN cyclic USING (src)
), walks AS (
  SELECT dst AS node, 1 AS hops FROM clean_edges
  UNION
  SELECT dst, hops + 1 FROM walks JOIN clean_edges ON src = node WHERE dst NOT IN (FROM endless)
)
SELECT model_name,
       CASE WHEN model_name NOT IN (FROM endless)
            THEN (SELECT coalesce(max(hops), 0) FROM walks WHERE node = m.model_name) END AS depth,
       model_name IN (FROM cyclic) AS on_cycle,
       (SELECT count(*) FROM all_paths
        WHERE src = m.model_name AND dst <> src AND dst IN (FROM clean_models)) AS downstream_models
FROM clean_models m
