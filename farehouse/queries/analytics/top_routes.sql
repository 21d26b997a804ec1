SELECT
    row_number() OVER (ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id)::INT
        AS route_rank,
    pickup_location_id, dropoff_location_id, a.zone_name AS pickup_zone,
    b.zone_name AS dropoff_zone,
    count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_duration_mins) AS avg_duration
FROM clean
LEFT JOIN zone_lookup a ON a.locationid = pickup_location_id
LEFT JOIN zone_lookup b ON b.locationid = dropoff_location_id
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY 2, 3, 4, 5
QUALIFY route_rank <= 100
