SELECT subject_id, DATE '2026-11-01' + unnest(range(7))::INTEGER AS activity_date FROM subjects
