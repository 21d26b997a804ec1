WITH trips AS (SELECT * FROM clean WHERE pickup_datetime < dropoff_datetime),
changes AS (
    SELECT pickup_datetime AS instant, 1 AS change FROM trips
    UNION ALL
    SELECT dropoff_datetime, -1 FROM trips
    UNION ALL
    SELECT unnest(generate_series(pickup_date, dropoff_datetime, INTERVAL 1 DAY)), 0 FROM trips
),
levels AS (SELECT instant, sum(change) OVER (ORDER BY instant)::BIGINT AS under_way FROM changes)
SELECT DISTINCT ON (trip_date) instant::DATE AS trip_date, under_way AS peak_trips,
    instant AS peak_at
FROM levels
WHERE under_way > 0
ORDER BY under_way DESC, instant
