WITH by_unit AS (
    SELECT *, unnest(['all', 'region', 'district', 'school']) AS scope,
        unnest([NULL, region_name, district_id::VARCHAR, school_id::VARCHAR]) AS unit
    FROM progress
    LEFT JOIN schools USING (school_id)
),
by_subgroup AS (
    SELECT *, unnest(['all', 'income_group', 'disability']) AS subgroup,
        unnest([NULL, income_group, disability]) AS subgroup_value
    FROM by_unit
),
published AS (
    SELECT school_year, scope, unit, subgroup, subgroup_value,
        if(count(met) < 10, NULL, count(*)) AS n_current,
        if(count(met) < 10, NULL, count(met)) AS n_paired,
        if(count(met) < 10, NULL, count(*) FILTER (met)) AS n_met,
        (20000 * n_met + n_paired) // (2 * n_paired) AS rate_bp,
        count(met) < 10 AS masked
    FROM by_subgroup
    GROUP BY school_year, scope, unit, subgroup, subgroup_value
)
SELECT *, if(masked, NULL, rank() OVER (
    PARTITION BY school_year, scope, subgroup, subgroup_value ORDER BY rate_bp DESC NULLS LAST
)) AS rate_rank
FROM published
