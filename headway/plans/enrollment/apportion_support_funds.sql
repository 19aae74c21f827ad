WITH usable AS (
    SELECT DISTINCT enrollment_id, student_id, district_id, start_date,
        greatest(start_date, DATE '2018-08-01') AS first_day,
        least(end_date, DATE '2026-07-31') AS last_day
    FROM enrollments JOIN students USING (student_id) JOIN schools USING (school_id)
    WHERE start_date IS NOT NULL AND district_id IS NOT NULL
),
claimed_days AS (
    SELECT *, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INT) AS claimed_day
    FROM usable
),
paid_days AS (
    SELECT student_id, district_id,
        CAST(year(claimed_day) + if(month(claimed_day) >= 8, 1, 0) AS INT) AS school_year
    FROM claimed_days
    QUALIFY row_number() OVER (
        PARTITION BY student_id, claimed_day ORDER BY start_date DESC, enrollment_id DESC
    ) = 1
),
districts AS (
    SELECT school_year, district_id, count(DISTINCT student_id) AS n_students, count(*) AS n_days
    FROM paid_days
    GROUP BY school_year, district_id
),
floors AS (
    SELECT *, 10000000000 * n_days // sum(n_days) OVER same_year AS cents,
        10000000000 * n_days % sum(n_days) OVER same_year AS remainder
    FROM districts
    WINDOW same_year AS (PARTITION BY school_year)
),
ranked AS (
    SELECT *, 10000000000 - sum(cents) OVER (PARTITION BY school_year) AS n_spare,
        row_number() OVER (PARTITION BY school_year ORDER BY remainder DESC, district_id) AS place
    FROM floors
)
SELECT school_year, district_id, n_students, n_days,
    CAST(CAST(cents + if(place <= n_spare, 1, 0) AS BIGINT) * 0.01 AS DECIMAL(18, 2)) AS amount
FROM ranked
