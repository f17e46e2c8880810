-- uses: picked_days, report_days
WITH weeks AS (
  SELECT pick_id, subject_id, week_id, week_start,
         coalesce(sum(COLUMNS('_min$|^load$')), 0)::BIGINT,
         arg_max(shown_acwr, activity_date) FILTER (shown_acwr IS NOT NULL) AS acwr
  FROM picked_days LEFT JOIN report_days USING (subject_id, activity_date)
  GROUP BY ALL
)
SELECT pick_id, a.subject_id, a.week_start AS week_a, b.week_start AS week_b,
       a.walk_min AS walk_a, b.walk_min AS walk_b, walk_a - walk_b AS walk_delta,
       a.power_walk_min AS power_walk_a, b.power_walk_min AS power_walk_b,
       power_walk_a - power_walk_b AS power_walk_delta,
       a.strength_min AS strength_a, b.strength_min AS strength_b,
       strength_a - strength_b AS strength_delta,
       a.other_min AS other_a, b.other_min AS other_b, other_a - other_b AS other_delta,
       a.total_min AS total_a, b.total_min AS total_b, total_a - total_b AS total_delta,
       a.load AS load_a, b.load AS load_b, load_a - load_b AS load_delta,
       a.acwr AS acwr_a, b.acwr AS acwr_b, round(acwr_a - acwr_b, 2) AS acwr_delta
FROM weeks a JOIN weeks b USING (pick_id)
WHERE a.week_id = 'A' AND b.week_id = 'B'
