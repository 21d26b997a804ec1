SELECT * EXCLUDE (source_file) FROM trip_records JOIN file_months USING (source_file)
