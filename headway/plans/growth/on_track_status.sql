SELECT y.student_id, y.school_year, y.score, arg_min(e.score, e.school_year) AS baseline_score,
    y.school_year - min(e.school_year) AS years_in,
    CASE
        WHEN max(e.score) >= 400 THEN 'proficient'
        WHEN years_in = 0 THEN 'baseline'
        WHEN years_in >= 5 THEN 'overdue'
        WHEN y.score >= baseline_score + (400 - baseline_score) * years_in * 0.2 THEN 'on_track'
        ELSE 'behind'
    END AS status
FROM yearly y
JOIN yearly e ON e.student_id = y.student_id AND e.school_year <= y.school_year
GROUP BY y.student_id, y.school_year, y.score
