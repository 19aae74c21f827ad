SELECT school_year, school_id, count(*) AS n_pairs,
    median(CAST(100 * growth AS BIGINT)) / 100 AS median_growth,
    median(growth_percentile) AS median_percentile
FROM ranked_pairs
GROUP BY ALL
