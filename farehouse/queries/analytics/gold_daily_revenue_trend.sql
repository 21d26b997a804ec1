WITH calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
        AS pickup_date FROM clean
),
days AS (
    SELECT
        pickup_date, count(source_file) AS trip_count,
        ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar LEFT JOIN clean USING (pickup_date)
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (ORDER BY pickup_date ROWS 6 PRECEDING)::DECIMAL(20, 2) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY year(pickup_date) ORDER BY pickup_date)::DECIMAL(20, 2)
        AS revenue_ytd
FROM days
