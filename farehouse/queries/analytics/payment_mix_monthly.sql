SELECT
    pickup_month, payment_type_id, label AS payment_description,
    count(*) AS trip_count, count(*) FILTER (tip_amount > 0) AS tipped_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS trip_share,
    sum(tip_amount) FILTER (fare_amount IS NOT NULL)
        / nullif(sum(fare_amount) FILTER (tip_amount IS NOT NULL), 0) AS tip_rate
FROM clean LEFT JOIN codes ON dimension = 'payment_type' AND member_id = payment_type_id
WHERE pickup_month IS NOT NULL
GROUP BY 1, 2, 3
