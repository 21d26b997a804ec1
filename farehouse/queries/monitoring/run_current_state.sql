WITH starts AS (
    SELECT DISTINCT ON (run_id) * FROM run_calls WHERE call_type = 'START'
    ORDER BY called_at, call_id
)
SELECT
    run_id, s.pipeline_name, s.p_year, s.p_month, s.p_day,
    if(e.call_id IS NULL, 'RUNNING', e.status) AS status, e.files_written, e.bytes_written,
    s.called_at AS start_time, e.called_at AS end_time, e.error_message
FROM starts s LEFT JOIN last_ends e USING (run_id)
