SELECT
    *,
    (SELECT count(*) FROM run_log r
        WHERE r.p_year = plan.p_year AND r.p_month = plan.p_month AND status = 'FAILED')
        AS failed_attempts
FROM (
    SELECT *, count(*) AS times_listed FROM requested ANTI JOIN loaded USING (p_year, p_month)
    GROUP BY ALL
) plan
