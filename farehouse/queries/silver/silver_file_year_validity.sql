WITH verdicts AS (
    SELECT
        source_file,
        file_year::INT AS file_year,
        trip_distance <= 0 OR fare_amount <= 0 OR total_amount <= 0
            OR tpep_dropoff_datetime <= tpep_pickup_datetime AS broken,
        (broken OR year(tpep_pickup_datetime) < 2024) IS NOT TRUE AS by_fixed,
        (broken OR year(tpep_pickup_datetime) <> file_year::INT) IS NOT TRUE AS by_file
    FROM (SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM trip_records_old)
    LEFT JOIN file_months USING (source_file)
)
SELECT
    source_file, file_year, count(*) AS total_rows,
    count(*) FILTER (by_fixed) AS valid_fixed_rule,
    count(*) FILTER (by_file) AS valid_file_rule,
    count(*) FILTER (by_fixed AND NOT by_file) AS newly_invalid,
    count(*) FILTER (by_file AND NOT by_fixed) AS newly_valid
FROM verdicts
GROUP BY ALL
