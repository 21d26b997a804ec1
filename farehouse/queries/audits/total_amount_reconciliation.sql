WITH gaps AS (
    SELECT source_file, vendor_id, total_amount - list_sum([
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee
    ]) AS gap
    FROM clean
    WHERE total_amount IS NOT NULL
)
SELECT
    source_file, vendor_id, count(*) AS trip_count,
    count(*) FILTER (gap > 0) AS over_count, count(*) FILTER (gap < 0) AS under_count,
    sum(gap)::DECIMAL(20, 2) AS net_gap, max(abs(gap))::DECIMAL(20, 2) AS max_abs_gap
FROM gaps
GROUP BY ALL
