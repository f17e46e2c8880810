SELECT DISTINCT translate(src, '"`', '') AS src, translate(dst, '"`', '') AS dst FROM dag_edges
