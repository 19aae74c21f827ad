WITH accepted AS (
    SELECT proposal FROM band_proposals
    EXCEPT
    SELECT proposal
    FROM band_proposals a
    JOIN band_proposals b USING (proposal)
    WHERE a.lo >= a.hi OR (a.band != b.band AND a.lo < b.hi AND b.lo < a.hi)
),
replayed AS (
    SELECT p.proposal, p.school_year, p.met AS met_today, p.growth >= b.required_growth AS met
    FROM (SELECT *, unnest((SELECT list(proposal) FROM accepted)) AS proposal FROM progress) p
    LEFT JOIN band_proposals b
        ON b.proposal = p.proposal AND p.prior_score >= b.lo AND p.prior_score < b.hi
)
SELECT proposal, school_year, count(met) AS n_paired, count(*) FILTER (met) AS n_met,
    (20000 * n_met + n_paired) // nullif(2 * n_paired, 0) AS rate_bp,
    count(*) FILTER (met AND NOT met_today) AS n_gained,
    count(*) FILTER (met_today AND NOT met) AS n_lost
FROM replayed
GROUP BY proposal, school_year
