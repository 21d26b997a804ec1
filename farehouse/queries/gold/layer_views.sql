WITH months AS (
    SELECT *, source_file = max(source_file) OVER () AS is_latest
    FROM file_sizes JOIN file_months USING (source_file)
)
SELECT
    'silver' AS layer, 'vw_trips' AS view_name,
    ifnull(sum(file_rows) FILTER (NOT is_latest), 0)::BIGINT AS rows_before,
    ifnull(sum(file_rows), 0)::BIGINT AS rows_after
FROM months
UNION ALL
SELECT 'gold', 'dim_' || dimension, count(*), count(*) FROM codes GROUP BY dimension
UNION ALL
SELECT 'gold', 'dim_location', count(*), count(*) FROM zone_lookup
