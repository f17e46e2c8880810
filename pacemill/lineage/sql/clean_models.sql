SELECT DISTINCT translate(model_name, '"`', '') AS model_name FROM dag_models
