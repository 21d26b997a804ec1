SELECT
    count(*) AS total_trips,
    sum(1 - is_valid_trip)::BIGINT AS invalid_trips,
    sum(is_outlier)::BIGINT AS outlier_trips,
    sum(1 - is_passenger_known)::BIGINT AS unknown_passenger,
    min(tip_amount) AS min_tip,
    count(*) - count(airport_fee) AS null_airport_fees,
    min(trip_duration_mins) FILTER (is_valid_trip = 1) AS min_duration,
    max(trip_duration_mins) FILTER (is_valid_trip = 1) AS max_duration,
    trunc(avg(trip_duration_mins) FILTER (is_valid_trip = 1))::INT AS avg_duration
FROM silver
