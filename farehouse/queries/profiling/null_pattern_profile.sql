WITH cells AS (
    UNPIVOT (
        SELECT row_number() OVER () AS row_no, vendorid AS vendor, payment_type AS payment,
            COLUMNS(* EXCLUDE (source_file)) IS NULL
        FROM trip_records
    ) ON COLUMNS(* EXCLUDE (row_no, vendor, payment)) INTO NAME column_name VALUE is_null
),
patterns AS (
    SELECT
        vendor, payment,
        ifnull(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_null), '')
            AS null_columns
    FROM cells
    GROUP BY row_no, vendor, payment
)
SELECT
    vendor AS vendorid, payment AS payment_type, null_columns, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY vendor) AS vendor_share
FROM patterns
GROUP BY vendor, payment, null_columns
