WITH cells AS (
    SELECT school_year, district_id, prior_band, avg(CAST(met AS INT)) AS met_share,
        count(*) / sum(count(*)) OVER (PARTITION BY school_year, district_id) AS share
    FROM progress
    LEFT JOIN schools USING (school_id)
    WHERE met IS NOT NULL
    GROUP BY school_year, district_id, prior_band
),
changes AS (
    SELECT coalesce(n.school_year, o.school_year + 1) AS later_year,
        coalesce(n.district_id, o.district_id) AS district,
        sum(o.share * o.met_share) AS previous_rate, sum(n.share * n.met_share) AS rate,
        coalesce(sum((n.met_share - o.met_share) * (n.share + o.share) / 2), 0) AS results_part
    FROM cells n
    FULL JOIN cells o ON o.school_year + 1 = n.school_year AND o.prior_band = n.prior_band
        AND o.district_id IS NOT DISTINCT FROM n.district_id
    GROUP BY later_year, district
)
SELECT later_year AS school_year, district AS district_id, previous_rate, rate,
    rate - previous_rate - results_part AS mix_part, results_part
FROM changes
WHERE mix_part IS NOT NULL
