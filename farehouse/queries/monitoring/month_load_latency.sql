WITH runs AS (
    SELECT
        *,
        min(end_time) FILTER (status = 'SUCCESS') OVER (PARTITION BY p_year, p_month)
            AS first_loaded_at
    FROM run_log
    WHERE p_year SIMILAR TO '[0-9]{4}' AND p_month SIMILAR TO '0[1-9]|1[0-2]'
)
SELECT
    p_year, p_month, min(start_time) AS first_tried_at, first_loaded_at,
    count(*) FILTER (status = 'FAILED') AS failed_attempts,
    (first_loaded_at::DATE - last_day(make_date(p_year::INT, p_month::INT, 1)))::INT
        AS days_after_month_end,
    epoch(first_loaded_at - min(start_time)) / 3600 AS hours_of_trying
FROM runs
GROUP BY p_year, p_month, first_loaded_at
