SELECT
    pickup_date, pickup_datetime,
    if(vendor_id BETWEEN 1 AND 3, vendor_id, 3)::SMALLINT AS vendor_id,
    if(payment_type_id BETWEEN 1 AND 6, payment_type_id, 5)::SMALLINT AS payment_type_id,
    if(rate_code_id BETWEEN 1 AND 6, rate_code_id, 99)::SMALLINT AS rate_code_id,
    if(pickup_location_id IN (SELECT locationid FROM zone_lookup), pickup_location_id, NULL)
        AS pickup_location_id,
    if(dropoff_location_id IN (SELECT locationid FROM zone_lookup), dropoff_location_id, NULL)
        AS dropoff_location_id,
    passenger_count, is_passenger_known, trip_duration_mins, trip_distance_miles,
    fare_amount, tip_amount, tolls_amount, total_amount
FROM clean
