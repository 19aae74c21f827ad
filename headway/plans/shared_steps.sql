-- The named steps that every job's SQL may use. DuckDB evaluates only those that it does.
WITH valid_scores AS (
    SELECT * FROM scores
    WHERE student_id IS NOT NULL AND school_year IS NOT NULL AND tested_at IS NOT NULL
        AND score >= 0 AND score < 500
),
yearly AS (
    SELECT * FROM valid_scores JOIN students USING (student_id)
    QUALIFY row_number() OVER (
        PARTITION BY student_id, school_year ORDER BY tested_at DESC, record_id DESC
    ) = 1
),
linked AS (
    SELECT y.*, p.score AS prior_score, p.tested_at AS prior_tested_at, p.skills AS prior_skills,
        CAST(y.score - p.score AS DECIMAL(18, 2)) AS growth
    FROM yearly y
    LEFT JOIN yearly p
        ON p.student_id = y.student_id AND p.school_year = CAST(y.school_year AS BIGINT) - 1
),
pairs AS (
    SELECT * FROM linked WHERE prior_score IS NOT NULL
),
progress AS (
    SELECT l.*, b.band AS prior_band, b.required_growth, l.growth >= b.required_growth AS met
    FROM linked l
    LEFT JOIN bands b ON l.prior_score >= b.lo AND l.prior_score < b.hi
),
ranked_pairs AS (
    SELECT *, count(*) OVER peers AS n_peers,
        CAST(least(99, greatest(1,
            50 * (rank() OVER by_growth - 1 + count(*) OVER by_growth) // count(*) OVER peers
        )) AS INT) AS growth_percentile
    FROM pairs
    WINDOW peers AS (PARTITION BY school_year, grade, floor(prior_score / 25)),
        by_growth AS (PARTITION BY school_year, grade, floor(prior_score / 25) ORDER BY growth)
),
usable_enrollments AS (
    SELECT DISTINCT * FROM enrollments
    WHERE school_id IS NOT NULL AND start_date IS NOT NULL
        AND (end_date IS NULL OR end_date >= start_date)
),
deciding_corrections AS (
    SELECT * FROM score_corrections
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),
corrected_scores AS (
    SELECT DISTINCT record_id, student_id, school_id, school_year, tested_at, score,
        CAST(NULL AS BIGINT) AS correction_id
    FROM scores
    WHERE record_id NOT IN (SELECT record_id FROM deciding_corrections)
    UNION ALL
    SELECT record_id, student_id, school_id, school_year, tested_at, score, correction_id
    FROM deciding_corrections
    WHERE change_kind = 'upsert'
),
upload_fields AS (
    SELECT *,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(nullif(regexp_replace(
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '^ +| +$', '', 'g'
            ), ''), 'NA')
        ) AS f
    FROM upload_lines
),
upload_status AS (
    SELECT *, CASE
        WHEN line_text IS NULL OR regexp_full_match(line_text, ' *')
            OR starts_with(line_text, 'record_id') THEN 'skipped'
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') THEN 'malformed'
        WHEN f[1] IS NULL
            OR NOT regexp_full_match(f[1], '[0-9]{1,18}')
            OR NOT regexp_full_match(f[2], '[0-9]{1,18}')
            OR NOT regexp_full_match(f[3], '[0-9]{1,18}')
            OR NOT regexp_full_match(f[4], '[0-9]{4}')
            OR starts_with(f[5], '0000')
            OR f[5] IS DISTINCT FROM
                strftime(try_strptime(f[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            OR NOT regexp_full_match(f[6], '-?[0-9]{1,16}([.][0-9]{1,2})?') THEN 'bad_value'
        ELSE 'ok'
    END AS status
    FROM upload_fields
),
upload_records AS (
    SELECT line_id, uploaded_at, CAST(f[1] AS BIGINT) AS record_id,
        CAST(f[2] AS BIGINT) AS student_id, CAST(f[3] AS BIGINT) AS school_id,
        CAST(f[4] AS INT) AS school_year, CAST(f[5] AS TIMESTAMP) AS tested_at,
        CAST(f[6] AS DECIMAL(18, 2)) AS score, f[7] AS remark
    FROM (SELECT line_id, uploaded_at, if(status = 'ok', f, NULL) AS f FROM upload_status)
    WHERE f IS NOT NULL
)
