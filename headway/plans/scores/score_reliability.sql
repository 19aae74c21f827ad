WITH complete AS (
    SELECT school_year, grade, test_mode, skills.* FROM yearly
    WHERE skills.listening BETWEEN 0 AND 499 AND skills.speaking BETWEEN 0 AND 499
        AND skills.reading BETWEEN 0 AND 499 AND skills.writing BETWEEN 0 AND 499
)
SELECT school_year, grade, test_mode, count(*) AS n_scores,
    stddev_samp((listening + speaking + reading + writing) / 4) AS sd_score,
    4 / 3 * (
        1 - (var_samp(listening) + var_samp(speaking) + var_samp(reading) + var_samp(writing))
            / nullif(var_samp(listening + speaking + reading + writing), 0)
    ) AS alpha,
    sd_score * sqrt(greatest(0, 1 - alpha)) AS standard_error
FROM complete
GROUP BY school_year, grade, test_mode
HAVING n_scores >= 10
