SELECT
    if(call_id IS NULL, 'log', 'call') AS origin, ifnull(call_id, log_id) AS origin_id,
    * EXCLUDE (log_id, call_id, pipeline_name, p_day)
FROM merged_log
