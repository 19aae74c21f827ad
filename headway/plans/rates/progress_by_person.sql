WITH RECURSIVE links AS (
    SELECT student_id AS a, other_student_id AS b FROM id_links
    UNION
    SELECT other_student_id, student_id FROM id_links
),
reachable AS (
    SELECT student_id, student_id AS other FROM students
    UNION
    SELECT student_id, b FROM reachable JOIN links ON a = other WHERE b IS NOT NULL
),
by_person AS (
    SELECT * FROM valid_scores
    JOIN (SELECT student_id, min(other) AS person FROM reachable GROUP BY ALL) USING (student_id)
    QUALIFY row_number() OVER (
        PARTITION BY person, school_year ORDER BY tested_at DESC, record_id DESC
    ) = 1
)
SELECT y.school_year, y.school_id, count(*) AS n_current, count(band) AS n_paired,
    count(*) FILTER (y.score - p.score >= required_growth) AS n_met,
    count(band) FILTER (y.student_id != p.student_id) AS n_recovered,
    (20000 * n_met + n_paired) // nullif(2 * n_paired, 0) AS rate_bp
FROM by_person y
LEFT JOIN by_person p ON p.person = y.person AND p.school_year = y.school_year - 1
LEFT JOIN bands ON p.score >= lo AND p.score < hi
GROUP BY y.school_year, y.school_id
