WITH RECURSIVE steps AS (
    SELECT school_id,
        if(successor_id IN (SELECT school_id FROM schools), successor_id, school_id) AS next_id
    FROM schools
),
visits AS (
    SELECT school_id, next_id AS visited FROM steps
    UNION
    SELECT v.school_id, s.next_id FROM visits v JOIN steps s ON s.school_id = v.visited
),
-- The last school of a chain steps to itself, so every walk ends in a loop.
ends AS (
    SELECT school_id, min(visited) AS end_id
    FROM visits
    WHERE visited IN (SELECT school_id FROM visits WHERE visited = school_id)
    GROUP BY school_id
)
SELECT school_year, coalesce(end_id, school_id) AS current_school_id,
    count(DISTINCT school_id) AS n_schools, count(*) AS n_current, count(met) AS n_paired,
    count(*) FILTER (met) AS n_met, (20000 * n_met + n_paired) // nullif(2 * n_paired, 0) AS rate_bp
FROM progress
LEFT JOIN ends USING (school_id)
GROUP BY school_year, current_school_id
