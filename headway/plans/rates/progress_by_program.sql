SELECT school_year, program_name, count(*) AS n_current, count(met) AS n_paired,
    count(*) FILTER (met) AS n_met, (20000 * n_met + n_paired) // nullif(2 * n_paired, 0) AS rate_bp
FROM (
    SELECT p.school_year, p.met, c.program_name
    FROM progress p
    LEFT JOIN program_changes c
        ON c.student_id = p.student_id AND c.effective_date <= CAST(p.tested_at AS DATE)
    QUALIFY row_number() OVER (
        PARTITION BY p.student_id, p.school_year
        ORDER BY c.effective_date DESC, c.recorded_at DESC, c.change_id DESC
    ) = 1
)
GROUP BY school_year, program_name
