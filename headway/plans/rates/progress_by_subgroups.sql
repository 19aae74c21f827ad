SELECT school_year, grouping(grade, income_group, disability) AS gid, grade, income_group,
    disability, count(*) AS n_current, count(met) AS n_paired, count(*) FILTER (met) AS n_met,
    (20000 * n_met + n_paired) // nullif(2 * n_paired, 0) AS rate_bp
FROM progress
GROUP BY school_year, CUBE (grade, income_group, disability)
