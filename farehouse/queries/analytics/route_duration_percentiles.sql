SELECT
    pickup_location_id, dropoff_location_id, count(*) AS trip_count,
    quantile_cont(trip_duration_mins::DOUBLE, 0.5) AS p50_mins,
    quantile_cont(trip_duration_mins::DOUBLE, 0.9) AS p90_mins
FROM clean
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    AND trip_duration_mins IS NOT NULL
GROUP BY ALL
