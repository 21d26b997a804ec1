SELECT
    borough,
    row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, pickup_location_id)::INT
        AS zone_rank,
    pickup_location_id AS location_id, zone_name, count(*) AS trip_count,
    ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY borough) AS borough_share
FROM clean JOIN zone_lookup ON locationid = pickup_location_id
GROUP BY borough, pickup_location_id, zone_name
QUALIFY zone_rank <= 5
