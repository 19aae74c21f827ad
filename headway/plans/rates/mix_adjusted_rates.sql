SELECT school_year, school_id, count(*) AS n_paired, count(*) FILTER (met) AS n_met,
    sum(chance) AS expected_met, n_met / nullif(expected_met, 0) AS success_ratio
FROM (
    SELECT *, avg(CAST(met AS INT)) OVER (PARTITION BY school_year, prior_band, grade) AS chance
    FROM progress
    WHERE met IS NOT NULL
)
GROUP BY school_year, school_id
