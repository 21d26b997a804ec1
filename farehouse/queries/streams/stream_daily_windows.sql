SELECT
    (pickup_datetime - INTERVAL 6 HOUR)::DATE + INTERVAL 6 HOUR AS window_start,
    (pickup_datetime - INTERVAL 6 HOUR)::DATE + INTERVAL 30 HOUR AS window_end,
    count(*) AS trip_count, ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM clean
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
