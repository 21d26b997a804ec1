SELECT
    grouping(pickup_month, borough, vendor_id, payment_type_id)::INT AS rollup_level,
    pickup_month, borough AS pickup_borough, vendor_id, payment_type_id, count(*) AS trip_count,
    ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
    ifnull(sum(tip_amount), 0)::DECIMAL(20, 2) AS tips
FROM clean LEFT JOIN zone_lookup ON locationid = pickup_location_id
GROUP BY CUBE (pickup_month, borough, vendor_id, payment_type_id)
HAVING count(*) > 0
