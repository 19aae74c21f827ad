WITH counts AS (
    SELECT school_year, district_id,
        nullif(trim(regexp_replace(lower(nfc_normalize(home_language)), ' +', ' ', 'g'), ' '), '')
            AS cleaned,
        count(*) AS n_paired, count(*) FILTER (met) AS n_met
    FROM progress
    LEFT JOIN schools USING (school_id)
    WHERE met IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT *, CAST(sum(n_paired) OVER district - n_paired AS BIGINT) AS other_paired,
        CAST(sum(n_met) OVER district - n_met AS BIGINT) AS other_met,
        n_paired < 10 OR other_paired < 10 AS masked
    FROM counts
    WINDOW district AS (PARTITION BY school_year, district_id)
)
SELECT school_year, district_id, cleaned AS home_language,
    if(masked, NULL, (20000 * n_met + n_paired) // (2 * n_paired)) AS rate_bp,
    if(masked, NULL, (20000 * other_met + other_paired) // (2 * other_paired)) AS others_bp,
    rate_bp - others_bp AS gap_bp, masked
FROM sides
