SELECT record_id, student_id, school_year, tested_at, score, CASE
    WHEN student_id IS NULL OR school_year IS NULL OR tested_at IS NULL THEN 'missing_key'
    WHEN score IS NULL THEN 'missing_score'
    WHEN score < 0 OR score >= 500 THEN 'out_of_range'
    WHEN student_id NOT IN (SELECT student_id FROM students) THEN 'unknown_entity'
END AS exclusion
FROM scores
