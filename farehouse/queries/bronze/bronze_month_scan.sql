SELECT * EXCLUDE (source_file), '2024' AS file_year, '01' AS file_month
FROM trip_records
WHERE source_file = 'tripdata_2024-01.parquet'
