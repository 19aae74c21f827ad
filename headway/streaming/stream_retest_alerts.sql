SELECT record_id, student_id, school_year, score,
    lag(record_id) OVER in_time AS previous_record_id, lag(score) OVER in_time AS previous_score
FROM (SELECT DISTINCT record_id, student_id, school_year, tested_at, score FROM valid_scores)
WINDOW in_time AS (PARTITION BY student_id, school_year ORDER BY tested_at, record_id)
QUALIFY abs(score - previous_score) >= 40
