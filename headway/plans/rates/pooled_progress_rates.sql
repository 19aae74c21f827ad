WITH pooled AS (
    SELECT y.school_year, y.school_id, count(DISTINCT p.school_year) AS n_years,
        count(*) AS n_paired, count(*) FILTER (p.met) AS n_met
    FROM (SELECT DISTINCT school_year, school_id FROM progress WHERE met IS NOT NULL) y
    JOIN progress p ON p.school_id = y.school_id AND p.met IS NOT NULL
        AND p.school_year BETWEEN y.school_year - 2 AND y.school_year
    GROUP BY y.school_year, y.school_id
),
terms AS (
    SELECT *, n_met / n_paired AS share, 1.96 * 1.96 / n_paired AS pull,
        sqrt(pull * share * (1 - share) + pull * pull / 4) AS spread
    FROM pooled
)
SELECT school_year, school_id, n_years, n_paired, n_met,
    (20000 * n_met + n_paired) // (2 * n_paired) AS rate_bp,
    if(n_met = 0, 0, (share + pull / 2 - spread) / (1 + pull)) AS share_low,
    if(n_met = n_paired, 1, (share + pull / 2 + spread) / (1 + pull)) AS share_high
FROM terms
