WITH files AS (
    SELECT
        file_path[19:22] AS p_year, file_path[30:31] AS p_month, count(*) AS n,
        sum(size_bytes)::BIGINT AS total
    FROM lake_files
    WHERE regexp_full_match(file_path, '(?s)bronze/trips/year=[0-9]{4}/month=[0-9]{2}/.*\.parquet')
    GROUP BY ALL
),
successes AS (
    SELECT DISTINCT ON (p_year, p_month) *
    FROM run_log
    WHERE status = 'SUCCESS' AND p_year IS NOT NULL AND p_month IS NOT NULL
    ORDER BY log_id DESC
)
SELECT
    p_year, p_month, ifnull(n, 0) AS file_count, ifnull(total, 0) AS lake_bytes,
    bytes_written AS logged_bytes,
    CASE
        WHEN log_id IS NULL THEN 'unlogged' WHEN n IS NULL THEN 'missing' WHEN n
            > 1 THEN 'extra_files'
        WHEN bytes_written = total THEN 'ok' ELSE 'size_differs'
    END AS verdict
FROM files FULL JOIN successes USING (p_year, p_month)
