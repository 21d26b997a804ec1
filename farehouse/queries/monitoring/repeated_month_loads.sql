WITH runs AS (
    SELECT DISTINCT ON (run_id) *
    FROM run_log
    WHERE status = 'SUCCESS' AND run_id IS NOT NULL AND p_year IS NOT NULL AND p_month IS NOT NULL
    ORDER BY log_id
)
SELECT
    p_year, p_month, count(*) AS success_runs, min(run_id) FILTER (place = 1) AS first_run_id,
    ifnull(sum(bytes_written) FILTER (place > 1), 0)::BIGINT AS extra_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY p_year, p_month ORDER BY log_id) AS place FROM runs)
GROUP BY ALL
HAVING count(*) > 1
