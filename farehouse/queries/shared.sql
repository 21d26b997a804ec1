-- Definitions that the other statements build on, in DuckDB's dialect. They are written for
-- plainness, and share nothing with the Spark code that they are compared with.
WITH editions AS (
    SELECT *, NULL::TIMESTAMP AS published_at FROM trip_records
    UNION ALL BY NAME
    SELECT * FROM trip_reissues
),
archive AS (
    SELECT * REPLACE (
        TRY_CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
        TRY_CAST(trunc(ratecodeid) AS BIGINT) AS ratecodeid
    )
    FROM (
        SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan', NULL, COLUMNS(*))
        FROM trip_records_old
    )
),
flagged_files AS (
    SELECT
        *,
        (trip_distance <= 0 OR fare_amount <= 0 OR total_amount <= 0
            OR tpep_dropoff_datetime <= tpep_pickup_datetime
            OR year(tpep_pickup_datetime) < 2024) IS TRUE AS invalid,
        (trip_distance > 100 OR fare_amount NOT BETWEEN 0 AND 500) IS TRUE AS outlier
    FROM (
        SELECT *, false AS is_archived FROM editions
        UNION ALL BY NAME
        SELECT *, true AS is_archived FROM archive
    )
),
silver_files AS (
    SELECT
        TRY_CAST(vendorid AS UTINYINT)::SMALLINT AS vendor_id,
        TRY_CAST(ratecodeid AS UTINYINT)::SMALLINT AS rate_code_id,
        TRY_CAST(payment_type AS UTINYINT)::SMALLINT AS payment_type_id,
        TRY_CAST(pulocationid AS SMALLINT) AS pickup_location_id,
        TRY_CAST(dolocationid AS SMALLINT) AS dropoff_location_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        TRY_CAST(
            epoch(date_trunc('minute', dropoff_datetime) - date_trunc('minute', pickup_datetime))
                / 60 AS INT
        ) AS trip_duration_mins,
        TRY_CAST(trip_distance::TEXT AS DECIMAL(10, 2)) AS trip_distance_miles,
        ifnull(TRY_CAST(passenger_count AS UTINYINT), 0)::INT AS passenger_count,
        substr(store_and_fwd_flag || ' ', 1, 1) AS store_and_fwd_flag,
        TRY_CAST(COLUMNS('^(fare_amount|extra|mta_tax)$')::TEXT AS DECIMAL(10, 2)),
        TRY_CAST(if(tip_amount < 0, 0, tip_amount)::TEXT AS DECIMAL(10, 2)) AS tip_amount,
        TRY_CAST(COLUMNS('^(tolls_amount|.*_surcharge)$')::TEXT AS DECIMAL(10, 2)),
        ifnull(TRY_CAST(airport_fee::TEXT AS DECIMAL(10, 2)), 0)::DECIMAL(10, 2) AS airport_fee,
        TRY_CAST(total_amount::TEXT AS DECIMAL(10, 2)) AS total_amount,
        (flagged_files.passenger_count IS NOT NULL)::INT AS is_passenger_known,
        (NOT invalid)::INT AS is_valid_trip,
        outlier::INT AS is_outlier,
        source_file,
        published_at,
        is_archived
    FROM flagged_files
),
flagged_editions AS (SELECT * EXCLUDE (is_archived) FROM flagged_files WHERE NOT is_archived),
silver_editions AS (SELECT * EXCLUDE (is_archived) FROM silver_files WHERE NOT is_archived),
flagged AS (SELECT * EXCLUDE (published_at) FROM flagged_editions WHERE published_at IS NULL),
silver AS (SELECT * EXCLUDE (published_at) FROM silver_editions WHERE published_at IS NULL),
clean AS (
    SELECT
        *, pickup_datetime::DATE AS pickup_date,
        date_trunc('month', pickup_datetime)::DATE AS pickup_month
    FROM silver
    WHERE is_valid_trip = 1 AND is_outlier = 0
),
file_months AS (
    SELECT source_file, source_file[10:13] AS file_year, source_file[15:16] AS file_month
    FROM (SELECT source_file FROM editions UNION SELECT source_file FROM trip_records_old)
    WHERE regexp_full_match(source_file, 'tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
),
file_sizes AS (SELECT source_file, count(*) AS file_rows FROM trip_records GROUP BY ALL),
loaded AS (
    SELECT DISTINCT p_year, p_month, true AS is_loaded FROM run_log WHERE status = 'SUCCESS'
),
requested AS (
    SELECT request_id, listed.year AS p_year, listed.month AS p_month
    FROM (SELECT request_id, unnest(p_months) AS listed FROM backfill_requests)
    WHERE listed.year IS NOT NULL AND listed.month IS NOT NULL
),
last_ends AS (
    SELECT DISTINCT ON (run_id) * FROM run_calls WHERE call_type = 'END'
    ORDER BY called_at DESC, call_id DESC
),
all_runs AS (
    SELECT *, NULL::BIGINT AS call_id FROM run_log
    UNION ALL BY NAME
    SELECT
        (SELECT ifnull(max(log_id), 0) FROM run_log)
            + row_number() OVER (ORDER BY called_at, call_id) AS log_id,
        call_id, pipeline_name, run_id, p_year, p_month, p_day, 'RUNNING' AS status,
        called_at AS start_time
    FROM (SELECT DISTINCT * FROM run_calls WHERE call_type = 'START')
),
merged_log AS (
    SELECT * FROM all_runs ANTI JOIN last_ends USING (run_id)
    UNION ALL
    SELECT all_runs.* REPLACE (
        e.status AS status, e.files_written AS files_written, e.bytes_written AS bytes_written,
        e.called_at AS end_time, e.error_message AS error_message)
    FROM all_runs JOIN last_ends e USING (run_id)
),
daily_schedule AS (
    SELECT
        window_start,
        strftime(window_start, '%Y') AS p_year,
        strftime(window_start, '%m') AS p_month,
        strftime(window_start, '%d') AS p_day
    FROM range(TIMESTAMP '2024-01-01 06:00:00', TIMESTAMP '2025-12-31 06:00:00', INTERVAL 1 DAY)
        AS t(window_start)
),
-- The codes that meters record.
codes(dimension, member_id, label, short_code) AS (
    VALUES
        ('vendor', 1, 'Creative Mobile Technologies', 'CMT'),
        ('vendor', 2, 'VeriFone Inc', 'VTS'),
        ('vendor', 3, 'Unknown', 'UNK'),
        ('payment_type', 1, 'Credit Card', 'CC'),
        ('payment_type', 2, 'Cash', 'CASH'),
        ('payment_type', 3, 'No Charge', 'NC'),
        ('payment_type', 4, 'Dispute', 'DISP'),
        ('payment_type', 5, 'Unknown', 'UNK'),
        ('payment_type', 6, 'Voided Trip', 'VOID'),
        ('rate_code', 1, 'Standard Rate', 'STD'),
        ('rate_code', 2, 'JFK', 'JFK'),
        ('rate_code', 3, 'Newark', 'EWR'),
        ('rate_code', 4, 'Nassau/Westchester', 'NAS'),
        ('rate_code', 5, 'Negotiated Fare', 'NEG'),
        ('rate_code', 6, 'Group Ride', 'GRP'),
        ('rate_code', 99, 'Unknown', 'UNK')
)
