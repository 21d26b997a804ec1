WITH files AS (
    SELECT
        source_file, count(*) AS total_rows, sum(invalid::INT) AS invalid_rows,
        avg(outlier::INT) AS outlier_share,
        avg((passenger_count IS NULL)::INT) AS unknown_passenger_share
    FROM flagged
    GROUP BY ALL
)
SELECT
    source_file, total_rows, invalid_rows / total_rows AS invalid_share, outlier_share,
    unknown_passenger_share,
    sum(invalid_rows) OVER earlier / sum(total_rows) OVER earlier AS baseline_invalid_share,
    (2 * invalid_rows * sum(total_rows) OVER earlier
        > 3 * total_rows * sum(invalid_rows) OVER earlier) IS TRUE AS alert
FROM files
WINDOW earlier AS (ORDER BY source_file ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
