WITH RECURSIVE links AS (
    SELECT student_id AS a, other_student_id AS b FROM id_links
    UNION
    SELECT other_student_id, student_id FROM id_links
),
reachable AS (
    SELECT student_id, student_id AS other FROM students
    UNION
    SELECT student_id, b FROM reachable JOIN links ON a = other
)
SELECT student_id, min(other) AS person_id, count(*) AS n_ids
FROM reachable
WHERE other IN (SELECT student_id FROM students)
GROUP BY student_id
