WITH trips AS (
    SELECT
        *,
        (isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime) AS hour_of_week,
        epoch(dropoff_datetime - pickup_datetime) / 3600 AS hours
    FROM clean
)
SELECT
    (hour_of_week // 24 + 1)::INT AS pickup_weekday, (hour_of_week % 24)::INT AS pickup_hour,
    count(pickup_datetime) AS trip_count, avg(fare_amount) AS avg_fare,
    sum(trip_distance_miles) FILTER (hours IS NOT NULL)
        / sum(hours) FILTER (trip_distance_miles IS NOT NULL) AS speed_mph
FROM range(168) week(hour_of_week) LEFT JOIN trips USING (hour_of_week)
GROUP BY hour_of_week
