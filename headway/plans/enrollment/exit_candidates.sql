WITH latest AS (
    SELECT *, [skills.listening, skills.speaking, skills.reading, skills.writing] AS parts
    FROM valid_scores
    JOIN students USING (student_id)
    WHERE tested_at < TIMESTAMP '2026-08-01'
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY school_year DESC, tested_at DESC, record_id DESC
    ) = 1
)
SELECT student_id, school_year, score,
    if(len([p FOR p IN parts IF p BETWEEN 0 AND 499]) = 4, list_min(parts), NULL) AS lowest_skill,
    e.school_id, coalesce(lowest_skill >= 350, false) AS ready
FROM latest
JOIN usable_enrollments e USING (student_id)
WHERE score >= 400 AND DATE '2026-07-31' BETWEEN start_date AND coalesce(end_date, 'infinity')
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY start_date DESC, e.school_id) = 1
