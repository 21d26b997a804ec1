WITH measures AS (
    SELECT
        COLUMNS('(_count|_distance|extra|_tax|_fee|_amount|_surcharge)$')::DOUBLE
    FROM trip_records
),
finite AS (
    SELECT * FROM (UNPIVOT measures ON COLUMNS(*) INTO NAME column_name VALUE v) WHERE isfinite(v)
)
SELECT
    column_name,
    count(v) AS value_count, count(*) FILTER (v < 0) AS negative_count,
    count(*) FILTER (v = 0) AS zero_count,
    min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS stddev_value
FROM (DESCRIBE SELECT * FROM measures) LEFT JOIN finite USING (column_name)
GROUP BY column_name
