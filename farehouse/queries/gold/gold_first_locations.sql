SELECT row_number() OVER (ORDER BY location_id)::INT AS location_rank, *
FROM (
    SELECT
        TRY_CAST(locationid AS SMALLINT) AS location_id, borough, zone_name, service_zone,
        count(*) OVER () AS location_count
    FROM zone_lookup
)
WHERE location_id IS NOT NULL
ORDER BY location_id
LIMIT 10
