SELECT
    source_file,
    count(*) AS total_rows,
    total_rows - count(vendorid) AS null_vendor,
    total_rows - count(passenger_count) AS null_passengers,
    total_rows - count(trip_distance) AS null_distance,
    total_rows - count(pulocationid) AS null_pickup_loc,
    total_rows - count(dolocationid) AS null_dropoff_loc,
    total_rows - count(fare_amount) AS null_fare,
    total_rows - count(tip_amount) AS null_tip,
    total_rows - count(total_amount) AS null_total,
    total_rows - count(payment_type) AS null_payment,
    total_rows - count(airport_fee) AS null_airport_fee,
    count(*) FILTER (trip_distance <= 0) AS zero_distance,
    count(*) FILTER (fare_amount <= 0) AS zero_or_neg_fare,
    count(*) FILTER (passenger_count <= 0) AS zero_passengers,
    count(*) FILTER (tip_amount < 0) AS negative_tip,
    count(*) FILTER (total_amount <= 0) AS zero_or_neg_total,
    count(*) FILTER (tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_before_pickup,
    min(tpep_pickup_datetime) AS earliest_trip,
    max(tpep_pickup_datetime) AS latest_trip,
    min(fare_amount) AS min_fare, max(fare_amount) AS max_fare, avg(fare_amount) AS avg_fare,
    min(trip_distance) AS min_distance, max(trip_distance) AS max_distance,
    avg(trip_distance) AS avg_distance
FROM trip_records
GROUP BY source_file
