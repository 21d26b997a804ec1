SELECT
    pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
    ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT * FROM silver_editions
    QUALIFY published_at IS NOT DISTINCT FROM max(published_at) OVER (PARTITION BY source_file)
)
WHERE is_valid_trip = 1 AND is_outlier = 0 AND pickup_datetime IS NOT NULL
GROUP BY 1
