SELECT
    file_year, file_month,
    count(*) AS source_rows, count(*) AS bronze_rows, count(*) AS silver_rows,
    count(*) FILTER (NOT is_gold) AS excluded_rows,
    count(*) FILTER (is_gold) AS gold_rows,
    count(*) FILTER (is_gold
        AND pickup_location_id IN (SELECT locationid FROM zone_lookup)
        AND dropoff_location_id IN (SELECT locationid FROM zone_lookup)) AS gold_zoned_rows,
    ifnull(sum(total_amount) FILTER (is_gold), 0)::DECIMAL(20, 2) AS gold_revenue
FROM (SELECT *, is_valid_trip = 1 AND is_outlier = 0 AS is_gold FROM silver)
JOIN file_months USING (source_file)
GROUP BY file_year, file_month
