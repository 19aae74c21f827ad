WITH first_sittings AS (
    SELECT student_id, school_year, record_id AS first_record, score AS first_score
    FROM valid_scores
    QUALIFY row_number() OVER (
        PARTITION BY student_id, school_year ORDER BY tested_at, record_id
    ) = 1
),
outcomes AS (
    SELECT *, first_score - prior_score >= required_growth AS met_at_first
    FROM progress
    JOIN first_sittings USING (student_id, school_year)
    WHERE met IS NOT NULL
)
SELECT school_year, school_id, count(*) AS n_paired, count(*) FILTER (met) AS n_met,
    count(*) FILTER (first_record != record_id) AS n_retested,
    count(*) FILTER (met > met_at_first) AS n_gained,
    count(*) FILTER (met < met_at_first) AS n_lost,
    (20000 * n_met + n_paired) // (2 * n_paired) AS rate_bp,
    (20000 * count(*) FILTER (met_at_first) + n_paired) // (2 * n_paired) AS first_sitting_bp
FROM outcomes
GROUP BY school_year, school_id
