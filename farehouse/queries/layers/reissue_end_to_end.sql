SELECT
    file_year, file_month, published_at, count(*) AS bronze_rows, count(*) AS silver_rows,
    count(*) FILTER (is_fact) AS fact_rows,
    ifnull(sum(total_amount) FILTER (is_fact), 0)::DECIMAL(20, 2) AS fact_revenue
FROM (
    SELECT *, is_valid_trip = 1 AND is_outlier = 0 AS is_fact
    FROM silver_editions JOIN file_months USING (source_file)
    QUALIFY published_at IS NOT DISTINCT FROM max(published_at) OVER (PARTITION BY source_file)
)
GROUP BY file_year, file_month, published_at
