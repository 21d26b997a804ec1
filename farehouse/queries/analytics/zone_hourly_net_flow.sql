WITH grid AS (
    SELECT locationid AS location_id, zone_name, unnest(range(24))::INT AS hour_of_day
    FROM zone_lookup
),
counts AS (
    SELECT
        *,
        (SELECT count(*) FROM clean
            WHERE pickup_location_id = location_id
                AND hour(pickup_datetime) = hour_of_day) AS pickups,
        (SELECT count(*) FROM clean
            WHERE dropoff_location_id = location_id
                AND hour(dropoff_datetime) = hour_of_day) AS dropoffs
    FROM grid
)
SELECT *, dropoffs - pickups AS net_flow FROM counts
