SELECT
    window_start, p_year, p_month, p_day,
    count(log_id) AS log_rows, count(*) FILTER (status = 'SUCCESS') AS success_rows,
    CASE WHEN log_rows = 0 THEN 'missed' WHEN success_rows > 0 THEN 'succeeded'
        ELSE 'unsuccessful' END AS coverage
FROM daily_schedule LEFT JOIN run_log USING (p_year, p_month, p_day)
GROUP BY 1, 2, 3, 4
