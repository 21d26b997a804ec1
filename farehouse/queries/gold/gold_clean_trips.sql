SELECT * EXCLUDE (source_file, pickup_date, pickup_month) FROM clean
