WITH runs AS (
    SELECT DISTINCT ON (run_id) *
    FROM run_log
    WHERE end_time > start_time AND run_id IS NOT NULL AND p_year IS NOT NULL
        AND p_month IS NOT NULL
    ORDER BY log_id
)
SELECT a.log_id, a.run_id, p_year, p_month, a.start_time, count(*) AS others_running
FROM runs a JOIN runs b USING (p_year, p_month)
WHERE a.log_id <> b.log_id AND b.start_time <= a.start_time AND a.start_time < b.end_time
GROUP BY ALL
