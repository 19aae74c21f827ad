WITH kept AS (
    SELECT * FROM upload_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY uploaded_at DESC, line_id DESC) = 1
),
compared AS (
    SELECT record_id, h.score AS held_score, u.score AS uploaded_score,
        concat_ws(',',
            if(h.student_id IS DISTINCT FROM u.student_id, 'student_id', NULL),
            if(h.school_id IS DISTINCT FROM u.school_id, 'school_id', NULL),
            if(h.school_year IS DISTINCT FROM u.school_year, 'school_year', NULL),
            if(h.tested_at IS DISTINCT FROM u.tested_at, 'tested_at', NULL),
            if(h.score IS DISTINCT FROM u.score, 'score', NULL)
        ) AS names,
        CASE
            WHEN h.record_id IS NULL THEN 'only_uploaded'
            WHEN u.record_id IS NULL
                THEN if(h.school_year IN (SELECT school_year FROM kept), 'only_held', NULL)
            WHEN names != '' THEN 'different'
        END AS finding
    FROM (SELECT DISTINCT * FROM scores) h
    FULL JOIN kept u USING (record_id)
)
SELECT record_id, finding, if(finding = 'different', names, NULL) AS differing, held_score,
    uploaded_score
FROM compared
WHERE finding IS NOT NULL
