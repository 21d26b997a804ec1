SELECT
    max_miles, max_fare, count(*) AS trip_count,
    ifnull(sum(TRY_CAST(total_amount::TEXT AS DECIMAL(10, 2))), 0)::DECIMAL(20, 2) AS revenue,
    avg(TRY_CAST(fare_amount::TEXT AS DECIMAL(10, 2))) AS avg_fare
FROM (
    SELECT *, unnest([100, 250, 500, 1000]) AS max_fare
    FROM (SELECT *, unnest([25, 50, 100, 200]) AS max_miles FROM flagged WHERE NOT invalid)
)
WHERE (trip_distance > max_miles OR fare_amount > max_fare) IS NOT TRUE
GROUP BY ALL
