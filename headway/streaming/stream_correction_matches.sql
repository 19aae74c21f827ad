SELECT DISTINCT correction_id, c.record_id, change_kind, s.record_id IS NOT NULL AS matched,
    s.score AS old_score, c.score AS new_score
FROM score_corrections c
LEFT JOIN scores s ON s.record_id = c.record_id
    AND abs(epoch_us(c.issued_at) - epoch_us(s.received_at)) <= epoch_us(INTERVAL 720 HOURS)
