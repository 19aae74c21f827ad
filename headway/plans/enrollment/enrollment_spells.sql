WITH spell_starts AS (
    SELECT DISTINCT student_id, school_id, start_date
    FROM usable_enrollments e
    WHERE NOT EXISTS (
        SELECT 1 FROM usable_enrollments o
        WHERE o.student_id = e.student_id AND o.school_id = e.school_id
            AND o.start_date < e.start_date
            AND (o.end_date IS NULL OR o.end_date + 1 >= e.start_date)
    )
),
spells AS (
    SELECT s.student_id, s.school_id, s.start_date,
        if(count(e.end_date) = count(*), max(e.end_date), NULL) AS end_date,
        count(*) AS n_enrollments
    FROM usable_enrollments e
    ASOF JOIN spell_starts s ON e.student_id = s.student_id AND e.school_id = s.school_id
        AND e.start_date >= s.start_date
    GROUP BY s.student_id, s.school_id, s.start_date
)
SELECT student_id, school_id, start_date, end_date, end_date - start_date + 1 AS n_days,
    n_enrollments
FROM spells
