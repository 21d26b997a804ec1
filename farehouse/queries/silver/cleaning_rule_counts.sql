WITH tests AS (
    SELECT
        row_no, source_file,
        unnest(range(1, 12))::INT AS rule_no,
        unnest([
            passenger_count IS NULL, airport_fee IS NULL, tip_amount < 0, trip_distance <= 0,
            trip_distance > 100,
            fare_amount <= 0, fare_amount > 500, fare_amount < 0,
            tpep_dropoff_datetime <= tpep_pickup_datetime,
            total_amount <= 0, year(tpep_pickup_datetime) < 2024
        ]) AS hit
    FROM (SELECT *, row_number() OVER () AS row_no FROM trip_records)
),
effects AS (
    SELECT
        *, CASE WHEN rule_no <= 3 THEN 'replace' WHEN rule_no IN (5, 7, 8) THEN 'outlier'
            ELSE 'invalid' END AS effect
    FROM tests
)
SELECT
    source_file, rule_no, effect,
    count(*) FILTER (hit) AS hit_count, count(*) FILTER (hit AND hits = 1) AS sole_hit_count,
    count(*) AS total_rows
FROM (SELECT *, count(*) FILTER (hit) OVER (PARTITION BY row_no, effect) AS hits FROM effects)
GROUP BY ALL
