SELECT
    p_year, p_month,
    CASE WHEN is_loaded THEN 'SKIPPED' WHEN file_rows IS NULL THEN 'FAILED' ELSE 'SUCCESS' END
        AS status,
    if(status = 'SUCCESS', file_rows, 0) AS rows_landed
FROM (SELECT DISTINCT p_year, p_month FROM requested)
LEFT JOIN loaded USING (p_year, p_month)
LEFT JOIN file_sizes ON source_file = 'tripdata_' || p_year || '-' || p_month || '.parquet'
