SELECT p_year, p_month, count(log_id) > 0 AS is_loaded, min(end_time) AS first_loaded_at
FROM (
    SELECT
        strftime(first_day, '%Y') AS p_year, strftime(first_day, '%m') AS p_month,
        'SUCCESS' AS status
    FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(first_day)
)
LEFT JOIN run_log USING (p_year, p_month, status)
GROUP BY ALL
