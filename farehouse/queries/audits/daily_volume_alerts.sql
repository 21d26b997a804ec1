WITH counts AS (
    SELECT tpep_pickup_datetime::DATE AS day, count(*) AS trips FROM trip_records GROUP BY ALL
),
latest AS (
    SELECT last_day(max(make_date(file_year::INT, file_month::INT, 1))) AS last_date
    FROM file_sizes JOIN file_months USING (source_file)
),
days AS (
    SELECT unnest(generate_series(DATE '2024-01-29', last_date, INTERVAL 1 DAY))::DATE
        AS pickup_date FROM latest
),
compared AS (
    SELECT
        pickup_date,
        ifnull((SELECT trips FROM counts WHERE day = pickup_date), 0) AS trip_count,
        ifnull((SELECT sum(trips) FROM counts WHERE pickup_date - day IN (7, 14, 21, 28)), 0) / 4
            AS baseline
    FROM days
)
SELECT
    *, CASE WHEN trip_count < baseline / 2 THEN 'low' WHEN trip_count > baseline * 1.5 THEN 'high'
        ELSE 'normal' END AS volume
FROM compared
