SELECT
    source_file, column_name, total_rows, total_rows - filled AS null_count,
    null_count / total_rows AS null_share
FROM (
    UNPIVOT (SELECT source_file, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (source_file)))
        FROM trip_records GROUP BY 1)
    ON COLUMNS(* EXCLUDE (source_file, total_rows)) INTO NAME column_name VALUE filled
)
