SELECT window_start, district_id, count(*) AS n_records,
    count(*) FILTER (score >= 0 AND score < 500) AS n_scored,
    avg(score) FILTER (score >= 0 AND score < 500) AS mean_score
FROM (
    SELECT DISTINCT record_id, school_id, score,
        CAST(tested_at AS DATE) - CAST(unnest(range(7)) AS INT) AS window_start
    FROM scores
    WHERE tested_at IS NOT NULL
)
LEFT JOIN schools USING (school_id)
GROUP BY ALL
