WITH trips AS (
    SELECT *, (service_zone = 'Airports') IS TRUE AS at_airport
    FROM clean LEFT JOIN zone_lookup ON locationid = pickup_location_id
)
SELECT
    source_file, vendor_id,
    count(*) FILTER (at_airport) AS airport_pickups,
    count(*) FILTER (at_airport AND airport_fee <= 0) AS without_fee,
    count(*) FILTER (NOT at_airport AND airport_fee > 0) AS charged_elsewhere,
    ifnull(sum(airport_fee) FILTER (NOT at_airport AND airport_fee > 0), 0)::DECIMAL(20, 2)
        AS fees_elsewhere
FROM trips
GROUP BY ALL
