SELECT
    dimension, member_id, label, short_code, borough, service_zone,
    count(*) OVER (PARTITION BY dimension) AS member_count
FROM (
    SELECT * FROM codes
    UNION ALL BY NAME
    SELECT 'location' AS dimension, locationid AS member_id, zone_name AS label, borough,
        service_zone FROM zone_lookup
)
