SELECT
    pickup_month, pickup_location_id, zone_name AS pickup_zone, borough AS pickup_borough,
    count(*) AS trip_count,
    ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
    ifnull(sum(tip_amount), 0)::DECIMAL(20, 2) AS tips
FROM clean LEFT JOIN zone_lookup ON locationid = pickup_location_id
GROUP BY ALL
