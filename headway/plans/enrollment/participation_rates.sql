WITH due AS (
    SELECT DISTINCT school_year, school_id, student_id
    FROM (SELECT *, CAST(unnest(range(2019, 2027)) AS INT) AS school_year FROM usable_enrollments)
    JOIN students USING (student_id)
    WHERE start_date <= make_date(school_year, 2, 1)
        AND (end_date IS NULL OR end_date >= make_date(school_year, 2, 1))
)
SELECT school_year, school_id, count(*) AS n_due, count(tested) AS n_tested,
    (20000 * n_tested + n_due) // (2 * n_due) AS participation_bp,
    n_tested < 0.95 * n_due AS below_target
FROM due
LEFT JOIN (SELECT DISTINCT student_id, school_year, true AS tested FROM valid_scores)
    USING (student_id, school_year)
GROUP BY school_year, school_id
