SELECT
    (tpep_pickup_datetime - INTERVAL 6 HOUR)::DATE + INTERVAL 6 HOUR AS window_start,
    (tpep_pickup_datetime - INTERVAL 6 HOUR)::DATE + INTERVAL 30 HOUR AS window_end,
    count(*) AS trip_count, count(DISTINCT source_file) AS file_count
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
