SELECT file_name, uploaded_at, count(*) AS n_lines,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    count(*) FILTER (status = 'bad_value') AS n_bad_value,
    min(line_no) FILTER (status NOT IN ('ok', 'skipped')) AS first_unreadable_line,
    (20000 * n_ok + n_lines - n_skipped) // nullif(2 * (n_lines - n_skipped), 0) AS readable_bp
FROM upload_status
GROUP BY file_name, uploaded_at
