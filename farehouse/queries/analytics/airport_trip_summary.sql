WITH ends AS (
    SELECT 'from' AS direction, pickup_location_id AS location_id, * FROM clean
    UNION ALL
    SELECT 'to', dropoff_location_id, * FROM clean
)
SELECT
    location_id, zone_name, direction, pickup_month, count(*) AS trip_count,
    avg(fare_amount) AS avg_fare, avg(trip_duration_mins) AS avg_duration,
    sum(tolls_amount)::DECIMAL(20, 2) AS tolls, sum(airport_fee)::DECIMAL(20, 2) AS airport_fees
FROM ends JOIN zone_lookup ON locationid = location_id
WHERE service_zone = 'Airports' AND pickup_month IS NOT NULL
GROUP BY ALL
