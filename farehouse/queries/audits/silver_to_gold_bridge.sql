WITH outcomes AS (
    SELECT
        source_file,
        TRY_CAST(total_amount::TEXT AS DECIMAL(10, 2)) AS total,
        CASE
            WHEN NOT invalid AND NOT outlier THEN 'kept'
            WHEN trip_distance <= 0 THEN 'bad_distance'
            WHEN fare_amount <= 0 THEN 'bad_fare'
            WHEN total_amount <= 0 THEN 'bad_total'
            WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'bad_times'
            WHEN invalid THEN 'early_pickup'
            WHEN trip_distance > 100 THEN 'long_distance'
            ELSE 'high_fare'
        END AS outcome
    FROM flagged
)
SELECT
    source_file, outcome, count(*) AS trip_count, ifnull(sum(total), 0)::DECIMAL(20, 2) AS revenue,
    count(*) / file_rows AS trip_share
FROM outcomes JOIN file_sizes USING (source_file)
GROUP BY source_file, outcome, file_rows
