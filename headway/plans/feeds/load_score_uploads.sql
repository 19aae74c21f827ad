SELECT line_id, status, record_id, student_id, school_id, school_year, tested_at, score, remark
FROM upload_status
LEFT JOIN upload_records USING (line_id)
