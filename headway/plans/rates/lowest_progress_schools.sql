WITH rated AS (
    SELECT school_year, school_id, count(met) AS n_paired,
        (20000 * count(*) FILTER (met) + n_paired) // nullif(2 * n_paired, 0) AS rate_bp
    FROM progress
    WHERE school_id IS NOT NULL
    GROUP BY school_year, school_id
    HAVING n_paired >= 10
),
named AS (
    SELECT *, count(*) OVER (PARTITION BY school_year) AS n_rated,
        rank() OVER (PARTITION BY school_year ORDER BY rate_bp) AS low_rank
    FROM rated
    QUALIFY low_rank <= ceil(n_rated / 20)
),
run_starts AS (
    SELECT school_id, school_year FROM named
    EXCEPT
    SELECT school_id, school_year + 1 FROM named
)
SELECT n.*, CAST(n.school_year - s.school_year + 1 AS BIGINT) AS years_running
FROM named n
ASOF JOIN run_starts s ON n.school_id = s.school_id AND n.school_year >= s.school_year
