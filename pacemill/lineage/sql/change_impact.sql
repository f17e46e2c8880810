-- uses: clean_edges, clean_models, all_paths
WITH seeds AS (
  SELECT DISTINCT change_id, translate(model_name, '"`', '') AS seed
  FROM dag_changes JOIN dag_models USING (file_path)
  WHERE file_path LIKE '%.sql'
), members AS (
  SELECT change_id, model_name, bool_or(role = 'seed') AS is_changed,
         bool_or(role = 'up') AS is_upstream, bool_or(role = 'down') AS is_downstream
  FROM (SELECT change_id, seed AS model_name, 'seed' AS role FROM seeds
        UNION ALL
        SELECT change_id, src, 'up' FROM seeds JOIN all_paths ON dst = seed
        UNION ALL
        SELECT change_id, dst, 'down' FROM seeds JOIN all_paths ON src = seed)
  JOIN clean_models USING (model_name)
  GROUP BY ALL
)
SELECT *,
       coalesce((SELECT string_agg(src, ',' ORDER BY src)
                 FROM clean_edges JOIN members parent ON parent.model_name = src
                 WHERE dst = m.model_name AND parent.change_id = m.change_id), '') AS parents
FROM members m
