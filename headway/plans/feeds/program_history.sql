WITH winners AS (
    SELECT * FROM program_changes
    WHERE effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, effective_date ORDER BY recorded_at DESC, change_id DESC
    ) = 1
),
real_changes AS (
    SELECT * FROM winners
    WINDOW in_time AS (PARTITION BY student_id ORDER BY effective_date)
    QUALIFY row_number() OVER in_time = 1
        OR program_name IS DISTINCT FROM lag(program_name) OVER in_time
)
SELECT student_id, effective_date AS valid_from, lead(effective_date) OVER in_time AS valid_to,
    program_name, row_number() OVER in_time AS version_no
FROM real_changes
WINDOW in_time AS (PARTITION BY student_id ORDER BY effective_date)
