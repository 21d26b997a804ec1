WITH known AS (
    SELECT dimension || '_id' AS key_column, member_id AS key_value FROM codes
    UNION ALL
    SELECT unnest(['pickup_location_id', 'dropoff_location_id']), locationid FROM zone_lookup
),
used AS (
    SELECT key_column, key_value
    FROM clean UNPIVOT INCLUDE NULLS (
        key_value FOR key_column IN (vendor_id, payment_type_id, rate_code_id, pickup_location_id,
            dropoff_location_id))
)
SELECT key_column, key_value, count(*) AS trip_count,
    count(*) / (SELECT count(*) FROM clean) AS trip_share
FROM used ANTI JOIN known USING (key_column, key_value)
GROUP BY 1, 2
