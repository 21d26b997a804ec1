SELECT
    source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
    total_amount,
    concat_ws(',',
        if(trip_distance <= 0, 'bad_distance', NULL),
        if(fare_amount <= 0, 'bad_fare', NULL),
        if(total_amount <= 0, 'bad_total', NULL),
        if(tpep_dropoff_datetime <= tpep_pickup_datetime, 'bad_times', NULL),
        if(year(tpep_pickup_datetime) < 2024, 'early_pickup', NULL),
        if(trip_distance > 100, 'long_distance', NULL),
        if(fare_amount > 500, 'high_fare', NULL),
        if(fare_amount < 0, 'negative_fare', NULL)) AS reasons,
    (NOT invalid)::INT AS is_valid_trip,
    outlier::INT AS is_outlier
FROM flagged
WHERE invalid OR outlier
