SELECT
    rate_code_id, label AS rate_description, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER () AS trip_share,
    avg(fare_amount) AS avg_fare, avg(trip_distance_miles) AS avg_distance,
    if(rate_code_id = 2, count(*) FILTER (fare_amount <> 70), NULL) AS off_flat_trips
FROM clean LEFT JOIN codes ON dimension = 'rate_code' AND member_id = rate_code_id
GROUP BY 1, 2
