WITH days AS (
    SELECT p.student_id, p.school_year, e.school_id, unnest(generate_series(
        greatest(e.start_date, CAST(p.prior_tested_at AS DATE)),
        least(e.end_date, CAST(p.tested_at AS DATE) - 1),
        INTERVAL 1 DAY
    )) AS day
    FROM pairs p
    JOIN usable_enrollments e USING (student_id)
),
credited AS (
    SELECT student_id, school_year, school_id
    FROM days
    GROUP BY student_id, school_year, school_id
    QUALIFY row_number() OVER (
        PARTITION BY student_id, school_year ORDER BY count(DISTINCT day) DESC, school_id
    ) = 1
)
SELECT school_year, c.school_id, count(*) AS n_paired, count(*) FILTER (met) AS n_met,
    count(*) FILTER (c.school_id IS DISTINCT FROM p.school_id) AS n_tested_elsewhere,
    (20000 * n_met + n_paired) // (2 * n_paired) AS rate_bp
FROM progress p
LEFT JOIN credited c USING (student_id, school_year)
WHERE met IS NOT NULL
GROUP BY school_year, c.school_id
