SELECT
    source_file,
    date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    count(*) - count(published_at) AS trips_before,
    count(published_at) AS trips_after,
    ifnull(sum(if(published_at IS NULL, -total_amount, total_amount)), 0)::DECIMAL(20, 2)
        AS revenue_change
FROM silver_editions
JOIN (SELECT source_file, max(published_at) AS latest FROM trip_reissues GROUP BY ALL)
    USING (source_file)
WHERE ifnull(published_at, latest) = latest
    AND is_valid_trip = 1 AND is_outlier = 0 AND pickup_datetime IS NOT NULL
GROUP BY ALL
