WITH corrected_yearly AS (
    SELECT * FROM corrected_scores
    JOIN students USING (student_id)
    WHERE school_year IS NOT NULL AND tested_at IS NOT NULL AND score >= 0 AND score < 500
    QUALIFY row_number() OVER (
        PARTITION BY student_id, school_year ORDER BY tested_at DESC, record_id DESC
    ) = 1
),
outcomes AS (
    SELECT y.school_year, y.school_id, true AS corrected,
        y.score - p.score >= required_growth AS met
    FROM corrected_yearly y
    JOIN corrected_yearly p ON p.student_id = y.student_id AND p.school_year = y.school_year - 1
    JOIN bands ON p.score >= lo AND p.score < hi
    UNION ALL
    SELECT school_year, school_id, false, met FROM progress WHERE met IS NOT NULL
)
SELECT school_year, school_id,
    count(*) FILTER (NOT corrected) AS paired_before,
    count(*) FILTER (NOT corrected AND met) AS met_before,
    (20000 * met_before + paired_before) // nullif(2 * paired_before, 0) AS rate_bp_before,
    count(*) FILTER (corrected) AS paired_after,
    count(*) FILTER (corrected AND met) AS met_after,
    (20000 * met_after + paired_after) // nullif(2 * paired_after, 0) AS rate_bp_after
FROM outcomes
GROUP BY school_year, school_id
HAVING paired_before != paired_after OR met_before != met_after
