SELECT
    a.borough AS pickup_borough, b.borough AS dropoff_borough, count(*) AS trip_count,
    sum(total_amount)::DECIMAL(20, 2) AS revenue, avg(fare_amount) AS avg_fare,
    avg(trip_duration_mins) AS avg_duration,
    count(*) / sum(count(*)) OVER (PARTITION BY a.borough) AS origin_share
FROM clean
LEFT JOIN zone_lookup a ON a.locationid = pickup_location_id
LEFT JOIN zone_lookup b ON b.locationid = dropoff_location_id
GROUP BY a.borough, b.borough
