WITH aged AS (
    SELECT
        *, epoch_us(greatest(max(start_time) OVER (), max(end_time) OVER ())) - epoch_us(start_time)
            AS age_us
    FROM run_log
)
SELECT
    log_id, run_id, p_year, p_month, start_time, age_us // 60000000 AS age_minutes,
    is_loaded IS TRUE AS month_loaded
FROM aged LEFT JOIN loaded USING (p_year, p_month)
WHERE status = 'RUNNING' AND age_us > 243 * 60000000::BIGINT
