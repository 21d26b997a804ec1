SELECT * EXCLUDE (source_file, published_at, is_archived)
FROM silver_files JOIN file_months USING (source_file)
WHERE published_at IS NULL
    AND NOT (is_archived AND source_file IN (SELECT source_file FROM trip_records))
