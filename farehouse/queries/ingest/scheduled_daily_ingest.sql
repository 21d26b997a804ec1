SELECT
    window_start, window_start + INTERVAL 1 DAY AS window_end, p_year, p_month, p_day,
    CASE WHEN file_rows IS NULL THEN 'FAILED' WHEN p_day = '01' THEN 'SUCCESS' ELSE 'SKIPPED' END
        AS status,
    if(status = 'SUCCESS', file_rows, 0) AS rows_landed
FROM daily_schedule
LEFT JOIN file_sizes ON source_file = 'tripdata_' || p_year || '-' || p_month || '.parquet'
