SELECT
    source_file, vendorid, count(*) AS total_trips,
    count(*) FILTER (invalid) AS invalid_trips, count(*) FILTER (outlier) AS outlier_trips,
    count(*) - count(passenger_count) AS unknown_passenger,
    10 * invalid_trips > total_trips AS alert
FROM flagged
GROUP BY 1, 2
