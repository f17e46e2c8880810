-- uses: exercise_points
WITH ranked AS (
  SELECT subject_id, point_name,
         date_trunc('month', timezone('Asia/Tokyo', loaded_at))::DATE AS batch_month,
         rank() OVER (PARTITION BY subject_id, point_name
                      ORDER BY update_time DESC NULLS LAST, raw) AS place
  FROM exercise_points
), offers AS (
  SELECT subject_id, point_name, batch_month, min(place) AS offered,
         min(min(place)) OVER (PARTITION BY subject_id, point_name ORDER BY batch_month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
  FROM ranked
  GROUP BY subject_id, point_name, batch_month
), counted AS (
  SELECT batch_month, subject_id,
         count(*) FILTER (held IS NULL) AS inserted_keys,
         count(*) FILTER (offered < held) AS updated_keys,
         count(*) FILTER (offered >= held) AS ignored_keys
  FROM offers
  GROUP BY ALL
)
SELECT *,
       (sum(inserted_keys) OVER (PARTITION BY subject_id ORDER BY batch_month))::BIGINT
         AS stored_keys
FROM counted
