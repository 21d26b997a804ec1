SELECT * EXCLUDE (source_file) FROM silver
