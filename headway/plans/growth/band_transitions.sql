WITH banded AS (
    SELECT student_id, school_year, band FROM yearly JOIN bands ON score >= lo AND score < hi
),
moves AS (
    SELECT school_year, prior_band, band, count(*) AS n_students,
        CAST(sum(count(*)) OVER (PARTITION BY school_year, prior_band) AS BIGINT) AS n_started
    FROM banded
    FULL JOIN (
        SELECT student_id, school_year + 1 AS school_year, band AS prior_band FROM banded
    ) USING (student_id, school_year)
    GROUP BY school_year, prior_band, band
)
SELECT school_year, prior_band, band, n_students,
    (20000 * n_students + n_started) // (2 * n_started) AS share_bp
FROM moves
WHERE school_year IN (SELECT school_year FROM banded)
