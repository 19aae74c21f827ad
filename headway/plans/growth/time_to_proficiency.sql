WITH careers AS (
    SELECT arg_min(score, school_year) AS first_score, max(score) >= 400 AS reached,
        coalesce(min(school_year) FILTER (score >= 400), max(school_year)) - min(school_year)
            AS years_in
    FROM yearly
    GROUP BY student_id
    HAVING first_score < 400
),
exits AS (
    SELECT band AS first_band, years_in,
        CAST(sum(count(*)) OVER (PARTITION BY band ORDER BY years_in DESC) AS BIGINT) AS n_at_risk,
        count(*) FILTER (reached) AS n_reached, count(*) FILTER (NOT reached) AS n_censored
    FROM careers
    LEFT JOIN bands ON first_score >= lo AND first_score < hi
    GROUP BY band, years_in
)
SELECT *,
    1 - product(1 - n_reached / n_at_risk) OVER (PARTITION BY first_band ORDER BY years_in)
        AS share_reached
FROM exits
