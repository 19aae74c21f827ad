WITH means AS (
    SELECT school_year, school_id, count(*) AS n_pairs, CAST(100 * sum(growth) AS BIGINT) AS total,
        sign(total) * ((2 * abs(total) + n_pairs) // (2 * n_pairs)) AS hundredths
    FROM pairs
    WHERE school_id IS NOT NULL
    GROUP BY school_year, school_id
    HAVING n_pairs >= 10
),
centred AS (
    SELECT *, median(hundredths) OVER (PARTITION BY school_year) AS middle FROM means
),
scaled AS (
    SELECT *, median(abs(hundredths - middle)) OVER (PARTITION BY school_year) AS spread
    FROM centred
)
SELECT school_year, school_id, n_pairs, CAST(hundredths * 0.01 AS DECIMAL(18, 2)) AS mean_growth,
    middle / 100 AS year_median, spread / 100 AS year_mad,
    CASE
        WHEN hundredths > middle + 5 * spread THEN 'high'
        WHEN hundredths < middle - 5 * spread THEN 'low'
    END AS flag
FROM scaled
