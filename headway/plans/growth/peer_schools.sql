WITH intakes AS (
    SELECT school_year, school_id, count(*) AS n, CAST(sum(growth) AS DOUBLE) / n AS mean_growth,
        (200 * count(*) FILTER (income_group = 'low') + n) // (2 * n) AS x,
        (200 * count(*) FILTER (disability = 'yes') + n) // (2 * n) AS y,
        (CAST(200 * sum(prior_score) AS BIGINT) + 100 * n) // (200 * n) AS z
    FROM pairs
    WHERE school_id IS NOT NULL
    GROUP BY school_year, school_id
    HAVING n >= 10
),
distances AS (
    SELECT school_year, a.school_id, b.school_id AS peer_school_id,
        CAST(pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2) AS BIGINT) AS distance,
        a.mean_growth, b.mean_growth AS peer_mean_growth
    FROM intakes a
    JOIN intakes b USING (school_year)
    WHERE a.school_id != b.school_id
)
SELECT school_year, school_id,
    CAST(row_number() OVER (
        PARTITION BY school_year, school_id ORDER BY distance, peer_school_id
    ) AS INT) AS peer_rank,
    peer_school_id, distance, mean_growth, peer_mean_growth
FROM distances
QUALIFY peer_rank <= 5
