SELECT school_year, school_id, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
    count(DISTINCT record_id) FILTER (score IS NULL) AS n_no_score,
    count(DISTINCT record_id) FILTER (skill_total IS NULL) AS n_partial,
    count(DISTINCT record_id) FILTER (4 * score::DECIMAL(30, 2) != skill_total) AS n_mismatch,
    count(DISTINCT record_id) FILTER (received_at > tested_at + INTERVAL 720 HOURS) AS n_late,
    count(DISTINCT record_id) FILTER (
        student_id IS NOT NULL AND school_id IS NOT NULL AND tested_at IS NOT NULL AND NOT enrolled
    ) AS n_not_enrolled
FROM (
    SELECT *,
        CAST(skills.listening AS BIGINT) + skills.speaking + skills.reading + skills.writing
            AS skill_total,
        EXISTS (
            SELECT 1 FROM enrollments e
            WHERE e.student_id = s.student_id AND e.school_id = s.school_id
                AND e.start_date <= CAST(s.tested_at AS DATE)
                AND (e.end_date IS NULL OR e.end_date >= CAST(s.tested_at AS DATE))
        ) AS enrolled
    FROM scores s
)
GROUP BY ALL
