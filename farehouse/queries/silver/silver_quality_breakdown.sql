SELECT
    is_valid_trip, is_outlier, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(trip_distance_miles) AS avg_distance
FROM silver
GROUP BY ALL
