SELECT
    * EXCLUDE (source_file), count(*) AS copies, count(DISTINCT source_file) AS file_count,
    min(source_file) AS first_file
FROM trip_records
GROUP BY ALL
HAVING count(*) > 1
