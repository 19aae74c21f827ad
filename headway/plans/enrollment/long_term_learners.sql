WITH entries AS (
    SELECT student_id, min(year(start_date + INTERVAL 5 MONTHS)) AS entry_year
    FROM usable_enrollments
    GROUP BY student_id
),
tested AS (
    SELECT school_year, school_id, growth, school_year - entry_year AS years_in,
        years_in >= 5 AND NOT EXISTS (
            SELECT 1 FROM yearly y
            WHERE y.student_id = l.student_id AND y.school_year <= l.school_year AND y.score >= 400
        ) AS long_term
    FROM linked l
    LEFT JOIN entries USING (student_id)
)
SELECT school_year, district_id, count(*) AS n_tested,
    count(*) FILTER (years_in IS NULL OR years_in < 0) AS n_no_entry,
    count(*) FILTER (long_term) AS n_long_term,
    count(*) FILTER (long_term AND growth <= 0) AS n_stalled,
    (20000 * n_long_term + n_tested - n_no_entry) // nullif(2 * (n_tested - n_no_entry), 0)
        AS long_term_bp
FROM tested
LEFT JOIN schools USING (school_id)
GROUP BY school_year, district_id
