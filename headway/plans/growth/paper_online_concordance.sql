WITH standings AS (
    SELECT grade, test_mode, score, count(*) AS n_scores,
        sum(count(*)) OVER (PARTITION BY grade, test_mode ORDER BY score) AS n_up_to,
        sum(count(*)) OVER (PARTITION BY grade, test_mode) AS n_total
    FROM yearly
    WHERE grade IS NOT NULL
    GROUP BY grade, test_mode, score
)
SELECT p.grade, p.score AS paper_score, p.n_scores AS n_paper, min(o.score) AS online_score
FROM standings p
LEFT JOIN standings o ON o.grade = p.grade AND o.test_mode = 'online'
    AND o.n_up_to * p.n_total >= p.n_up_to * o.n_total
WHERE p.test_mode = 'paper'
GROUP BY ALL
