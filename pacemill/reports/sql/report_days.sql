-- Everything that the weekly pages show, for each day that has any of it.
-- uses: exercise_daily_categorized, acwr_daily
WITH minutes AS (
  SELECT subject_id, activity_date,
         sum(duration_minutes) FILTER (category = 'walk') AS walk_min,
         sum(duration_minutes) FILTER (category = 'power_walk') AS power_walk_min,
         sum(duration_minutes) FILTER (category = 'strength') AS strength_min,
         sum(duration_minutes) FILTER (category = 'other') AS other_min,
         sum(duration_minutes) AS total_min
  FROM exercise_daily_categorized
  GROUP BY ALL
)
SELECT *, round(acwr + sign(acwr) * 1e-9, 2) AS shown_acwr
FROM acwr_daily LEFT JOIN minutes USING (subject_id, activity_date)
