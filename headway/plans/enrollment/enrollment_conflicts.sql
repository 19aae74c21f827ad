SELECT student_id, school_a, school_b, CAST(min(day) AS DATE) AS first_day,
    CAST(max(day) AS DATE) AS last_day, count(DISTINCT day) AS n_days
FROM (
    SELECT student_id, a.school_id AS school_a, b.school_id AS school_b, unnest(generate_series(
        greatest(a.start_date, b.start_date),
        least(a.end_date, b.end_date, DATE '2026-07-31'),
        INTERVAL 1 DAY
    )) AS day
    FROM usable_enrollments a
    JOIN usable_enrollments b USING (student_id)
    WHERE a.school_id < b.school_id
)
GROUP BY ALL
