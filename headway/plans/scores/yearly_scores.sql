SELECT student_id, school_year, record_id, tested_at, score, band, n_valid, best_score
FROM yearly
JOIN (
    SELECT student_id, school_year, count(DISTINCT record_id) AS n_valid, max(score) AS best_score
    FROM valid_scores
    GROUP BY ALL
) USING (student_id, school_year)
LEFT JOIN bands ON score >= lo AND score < hi
