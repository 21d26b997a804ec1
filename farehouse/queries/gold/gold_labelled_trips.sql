SELECT
    pickup_datetime, dropoff_datetime, trip_duration_mins, trip_distance_miles, fare_amount,
    tip_amount, total_amount,
    (SELECT label FROM codes WHERE dimension = 'vendor' AND member_id = vendor_id) AS vendor_name,
    (SELECT label FROM codes WHERE dimension = 'payment_type' AND member_id = payment_type_id)
        AS payment_description,
    (SELECT label FROM codes WHERE dimension = 'rate_code' AND member_id = rate_code_id)
        AS rate_description,
    (SELECT zone_name FROM zone_lookup WHERE locationid = pickup_location_id) AS pickup_zone,
    (SELECT borough FROM zone_lookup WHERE locationid = pickup_location_id) AS pickup_borough,
    (SELECT zone_name FROM zone_lookup WHERE locationid = dropoff_location_id) AS dropoff_zone,
    (SELECT borough FROM zone_lookup WHERE locationid = dropoff_location_id) AS dropoff_borough
FROM clean
