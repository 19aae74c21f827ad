WITH RECURSIVE owned AS (
    SELECT student_id, 'students' AS table_name, CAST(NULL AS DATE) AS active_on, false AS enrolled
    FROM students
    UNION ALL
    SELECT student_id, 'id_links', NULL, false FROM id_links
    UNION ALL
    SELECT student_id, 'scores', CAST(greatest(tested_at, received_at) AS DATE), false FROM scores
    UNION ALL
    SELECT student_id, 'enrollments', greatest(start_date, end_date), end_date IS NULL
    FROM enrollments
    UNION ALL
    SELECT student_id, 'program_changes', greatest(effective_date, CAST(recorded_at AS DATE)), false
    FROM program_changes
    UNION ALL
    SELECT coalesce(c.student_id, s.student_id), 'score_corrections',
        CAST(greatest(tested_at, issued_at) AS DATE), false
    FROM score_corrections c
    LEFT JOIN (SELECT DISTINCT record_id, student_id FROM scores) s USING (record_id)
),
links AS (
    SELECT student_id AS a, other_student_id AS b FROM id_links
    UNION
    SELECT other_student_id, student_id FROM id_links
),
reachable AS (
    SELECT student_id, student_id AS other FROM owned
    UNION
    SELECT student_id, b FROM reachable JOIN links ON a = other
),
by_person AS (
    SELECT owned.*, person_id
    FROM owned
    JOIN (SELECT student_id, min(other) AS person_id FROM reachable GROUP BY student_id)
        USING (student_id)
),
expired AS (
    SELECT person_id, max(active_on) AS last_active FROM by_person
    GROUP BY person_id
    HAVING max(active_on) < DATE '2021-08-01' AND NOT bool_or(enrolled)
)
SELECT person_id, table_name, last_active, count(*) AS n_removed
FROM by_person JOIN expired USING (person_id)
GROUP BY person_id, table_name, last_active
