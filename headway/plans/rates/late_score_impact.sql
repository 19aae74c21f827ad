WITH known_at_deadline AS (
    SELECT *
    FROM (SELECT *, school_year + unnest([0, 1]) AS report_year FROM valid_scores)
    JOIN students USING (student_id)
    WHERE (year(received_at), month(received_at)) < (report_year, 6)
    QUALIFY row_number() OVER (
        PARTITION BY student_id, school_year, report_year ORDER BY tested_at DESC, record_id DESC
    ) = 1
),
outcomes AS (
    SELECT y.school_year, y.school_id, false AS is_final,
        y.score - p.score >= required_growth AS met
    FROM known_at_deadline y
    JOIN known_at_deadline p USING (student_id, report_year)
    JOIN bands ON p.score >= lo AND p.score < hi
    WHERE p.school_year < y.school_year
    UNION ALL
    SELECT school_year, school_id, true, met FROM progress WHERE met IS NOT NULL
)
SELECT school_year, district_id,
    count(*) FILTER (NOT is_final) AS paired_deadline,
    count(*) FILTER (NOT is_final AND met) AS met_deadline,
    (20000 * met_deadline + paired_deadline) // nullif(2 * paired_deadline, 0) AS rate_bp_deadline,
    count(*) FILTER (is_final) AS paired_final,
    count(*) FILTER (is_final AND met) AS met_final,
    (20000 * met_final + paired_final) // nullif(2 * paired_final, 0) AS rate_bp_final
FROM outcomes
LEFT JOIN schools USING (school_id)
GROUP BY school_year, district_id
