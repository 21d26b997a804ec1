SELECT
    file_year, file_month,
    count(*) FILTER (NOT invalid AND NOT outlier) AS gold_rows_before,
    count(*) AS silver_rows,
    count(*) FILTER (now_invalid) AS invalid_trips,
    count(*) FILTER (now_outlier) AS outlier_trips,
    count(*) FILTER (NOT now_invalid AND NOT now_outlier) AS gold_rows,
    ifnull(
        sum(TRY_CAST(total_amount::TEXT AS DECIMAL(10, 2)))
            FILTER (NOT now_invalid AND NOT now_outlier),
        0
    )::DECIMAL(20, 2) AS gold_revenue
FROM (
    SELECT
        *,
        (trip_distance <= 0 OR fare_amount <= 0 OR total_amount <= 0
            OR tpep_dropoff_datetime <= tpep_pickup_datetime
            OR year(tpep_pickup_datetime) <> file_year::INT) IS TRUE AS now_invalid,
        (trip_distance > 50 OR fare_amount NOT BETWEEN 0 AND 1000) IS TRUE AS now_outlier
    FROM flagged JOIN file_months USING (source_file)
)
GROUP BY file_year, file_month
