WITH latest AS (
    SELECT source_file, max(published_at) AS published_at FROM trip_reissues GROUP BY ALL
),
fresh AS (
    SELECT * EXCLUDE (published_at) FROM trip_reissues
    SEMI JOIN latest USING (source_file, published_at)
),
unchanged AS (SELECT * FROM trip_records INTERSECT ALL SELECT * FROM fresh),
counts AS (
    SELECT
        *,
        (SELECT count(*) FROM trip_records WHERE source_file = latest.source_file) AS old_rows,
        (SELECT count(*) FROM fresh WHERE source_file = latest.source_file) AS new_rows,
        (SELECT count(*) FROM unchanged WHERE source_file = latest.source_file) AS unchanged_rows
    FROM latest
)
SELECT *, old_rows - unchanged_rows AS removed_rows, new_rows - unchanged_rows AS added_rows
FROM counts
