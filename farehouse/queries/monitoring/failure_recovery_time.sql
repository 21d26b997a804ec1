WITH failures AS (
    SELECT
        log_id, p_year, p_month, end_time AS failed_at,
        (SELECT min(end_time) FROM run_log s
            WHERE s.status = 'SUCCESS' AND s.p_year = f.p_year AND s.p_month = f.p_month
                AND s.end_time >= f.end_time)
            AS recovered_at
    FROM run_log f
    WHERE status = 'FAILED' AND end_time IS NOT NULL
)
SELECT *, (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000000 AS wait_seconds FROM failures
