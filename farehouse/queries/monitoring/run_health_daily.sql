SELECT
    start_time::DATE AS run_date, pipeline_name, count(*) AS log_rows,
    count(DISTINCT run_id) AS run_count,
    count(*) FILTER (status = 'SUCCESS') AS success_rows,
    count(*) FILTER (status = 'FAILED') AS failed_rows,
    count(*) FILTER (status = 'RUNNING') AS running_rows,
    ifnull(sum(bytes_written), 0)::BIGINT AS bytes_written,
    avg(epoch(end_time - start_time)) FILTER (end_time >= start_time) AS avg_seconds,
    max(epoch(end_time - start_time)) FILTER (end_time >= start_time) AS max_seconds
FROM run_log
GROUP BY 1, 2
