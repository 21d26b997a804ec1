WITH types AS (
    SELECT
        layout,
        lower(column_name) AS column_name,
        CASE column_type
            WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type)
        END AS found_type
    FROM (
        SELECT 'current' AS layout, * FROM (DESCRIBE trip_records)
        UNION ALL
        SELECT 'old', * FROM (DESCRIBE trip_records_old)
    )
    WHERE column_name <> 'source_file'
),
expected AS (SELECT column_name, found_type AS expected_type FROM types WHERE layout = 'current'),
files AS (
    SELECT 'current' AS layout, * FROM file_sizes
    UNION ALL
    SELECT 'old', source_file, count(*) FROM trip_records_old GROUP BY ALL
)
SELECT
    layout, source_file, column_name, expected_type, found_type,
    CASE WHEN found_type IS NULL THEN 'missing' WHEN found_type <> expected_type THEN 'type_differs'
        ELSE 'ok' END
        AS verdict,
    file_rows
FROM (SELECT *, unnest((SELECT list(expected) FROM expected), recursive := true) FROM files)
LEFT JOIN types USING (layout, column_name)
