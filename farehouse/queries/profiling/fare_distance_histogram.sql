WITH edges AS (
    SELECT
        *,
        [edge FOR edge IN [0, 5, 10, 20, 50, 100, 500] IF fare_amount <= edge][1] AS fare_edge,
        [edge FOR edge IN [0, 1, 2, 5, 10, 25, 100] IF trip_distance <= edge][1] AS distance_edge
    FROM trip_records
)
SELECT
    if(fare_amount IS NULL, 'missing', ifnull(fare_edge::TEXT, 'over')) AS fare_band,
    if(trip_distance IS NULL, 'missing', ifnull(distance_edge::TEXT, 'over')) AS distance_band,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER () AS trip_share
FROM edges
GROUP BY 1, 2
