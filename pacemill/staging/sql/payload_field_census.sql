-- uses: raw_points
WITH RECURSIVE nodes AS (
  SELECT row_number() OVER () AS row_id, data_type, loaded_at, NULL::VARCHAR AS path, doc AS node
  FROM raw_points
  WHERE doc IS NOT NULL
  UNION ALL
  SELECT row_id, data_type, loaded_at,
         if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)),
         child.value
  FROM nodes, json_each(node) AS child
  WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT data_type, path AS field_path,
       CASE json_type(node)
         WHEN 'VARCHAR' THEN 'string'
         WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'NULL' THEN 'null'
         ELSE 'number'
       END AS json_type,
       count(DISTINCT row_id) AS raw_rows,
       timezone('UTC', min(loaded_at)) AS first_loaded_at,
       timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL
