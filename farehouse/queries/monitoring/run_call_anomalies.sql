WITH runs AS (
    SELECT
        run_id,
        count(DISTINCT call_id) FILTER (call_type = 'START') AS start_calls,
        count(DISTINCT call_id) FILTER (call_type = 'END') AS end_calls,
        count(DISTINCT status) FILTER (call_type = 'END' AND status IN ('SUCCESS', 'FAILED'))
            AS outcomes,
        (run_id IN (SELECT run_id FROM run_log)) IS TRUE AS is_logged
    FROM run_calls
    GROUP BY run_id
)
SELECT
    run_id, start_calls, end_calls,
    end_calls > 0 AND start_calls = 0 AND NOT is_logged AS no_start,
    start_calls > 0 AND end_calls = 0 AS no_end,
    start_calls > 1 OR (start_calls = 1 AND is_logged) AS repeated_start,
    outcomes = 2 AS conflicting_ends
FROM runs
WHERE no_start OR no_end OR repeated_start OR conflicting_ends
