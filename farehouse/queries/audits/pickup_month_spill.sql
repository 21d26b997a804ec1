SELECT
    source_file, pickup_month,
    date_diff('month', make_date(file_year::INT, file_month::INT, 1), pickup_month)::INT
        AS month_offset,
    row_count, row_count / file_rows AS file_share
FROM (
    SELECT
        source_file, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
        count(*) AS row_count
    FROM trip_records
    GROUP BY ALL
)
JOIN file_sizes USING (source_file)
LEFT JOIN file_months USING (source_file)
