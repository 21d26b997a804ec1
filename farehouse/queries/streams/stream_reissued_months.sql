SELECT
    source_file, published_at, count(*) AS trip_count,
    count(*) FILTER (invalid) AS invalid_trips, count(*) FILTER (outlier) AS outlier_trips
FROM flagged_editions
GROUP BY 1, 2
QUALIFY published_at IS NOT DISTINCT FROM max(published_at) OVER (PARTITION BY source_file)
