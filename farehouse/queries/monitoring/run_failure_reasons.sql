SELECT
    ifnull(nullif(trim(regexp_replace(lower(split_part(error_message, chr(10), 1)), '[0-9]+', '#',
        'g'), ' '), ''), '(none)')
        AS reason,
    count(*) AS failure_rows, count(*) / sum(count(*)) OVER () AS failure_share,
    min(start_time) AS first_seen, max(start_time) AS last_seen
FROM run_log
WHERE status = 'FAILED'
GROUP BY 1
