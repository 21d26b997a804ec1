WITH numbered AS (
    SELECT
        source_file, fare_amount,
        [vendor_id, pickup_location_id, dropoff_location_id,
            epoch_us(pickup_datetime), epoch_us(dropoff_datetime)]::TEXT AS trip,
        row_number() OVER (PARTITION BY source_file, trip, fare_amount) AS copy_no
    FROM silver
)
SELECT
    a.source_file,
    count(*) FILTER (a.fare_amount < 0) AS negative_rows,
    count(b.fare_amount) AS matched_pairs,
    negative_rows - matched_pairs AS unmatched_rows,
    ifnull(sum(b.fare_amount), 0)::DECIMAL(20, 2) AS reversed_fare
FROM numbered a
LEFT JOIN (SELECT * FROM numbered WHERE fare_amount > 0) b
    ON a.source_file = b.source_file AND a.trip = b.trip AND a.copy_no = b.copy_no
        AND -a.fare_amount = b.fare_amount
GROUP BY a.source_file
