SELECT
    file_year AS p_year, file_month AS p_month, if(is_loaded, 'SKIPPED', 'SUCCESS') AS status,
    file_rows AS source_rows, if(is_loaded, 0, file_rows) AS bronze_rows
FROM file_sizes
JOIN file_months USING (source_file)
LEFT JOIN loaded ON loaded.p_year = file_year AND loaded.p_month = file_month
