SELECT
    vendor_id, short_code AS vendor_code, count(*) AS trip_count,
    count(*) FILTER (is_valid_trip = 0) AS invalid_trips,
    count(*) FILTER (is_outlier = 1) AS outlier_trips,
    count(*) FILTER (is_passenger_known = 0) AS unknown_passenger,
    count(*) FILTER (store_and_fwd_flag = 'Y') AS stored_trips,
    count(*) / sum(count(*)) OVER () AS trip_share,
    ifnull(sum(total_amount) FILTER (is_valid_trip = 1 AND is_outlier = 0), 0)::DECIMAL(20, 2)
        AS clean_revenue
FROM silver LEFT JOIN codes ON dimension = 'vendor' AND member_id = vendor_id
GROUP BY 1, 2
