SELECT record_id, school_year, school_id, student_id,
    CAST(row_number() OVER (stratum ORDER BY sha256('audit:' || record_id)) AS INT) AS draw_no,
    count(*) OVER stratum / least(5, count(*) OVER stratum) AS weight
FROM yearly
WINDOW stratum AS (PARTITION BY school_year, school_id)
QUALIFY draw_no <= 5
