WITH sides AS (
    SELECT student_id, school_year, grade,
        unnest(['listening', 'speaking', 'reading', 'writing']) AS skill,
        unnest([skills.listening, skills.speaking, skills.reading, skills.writing]) AS later,
        unnest([
            prior_skills.listening, prior_skills.speaking,
            prior_skills.reading, prior_skills.writing
        ]) AS earlier
    FROM pairs
),
gains AS (
    SELECT *, later - earlier AS gain,
        count(*) OVER pair = 4 AND gain = min(later - earlier) OVER pair AS slowest
    FROM sides
    WHERE later BETWEEN 0 AND 499 AND earlier BETWEEN 0 AND 499
    WINDOW pair AS (PARTITION BY student_id, school_year)
)
SELECT school_year, grade, skill, count(*) AS n_gains, avg(gain) AS mean_gain,
    stddev_samp(gain) AS sd_gain, count(*) FILTER (slowest) AS n_slowest
FROM gains
GROUP BY ALL
