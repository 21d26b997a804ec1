WITH months AS (
    SELECT
        pickup_month, count(*) AS trip_count,
        sum(total_amount)::DECIMAL(20, 2) AS revenue, sum(tip_amount)::DECIMAL(20, 2) AS tips,
        avg(fare_amount) AS avg_fare, avg(trip_distance_miles) AS avg_distance,
        avg(trip_duration_mins) AS avg_duration,
        avg(passenger_count) FILTER (is_passenger_known = 1) AS avg_passengers
    FROM clean
    WHERE pickup_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    this.revenue / nullif(last_month.revenue, 0) - 1 AS mom_growth,
    this.revenue / nullif(last_year.revenue, 0) - 1 AS yoy_growth
FROM months this
LEFT JOIN months last_month ON last_month.pickup_month = this.pickup_month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.pickup_month = this.pickup_month - INTERVAL 12 MONTH
