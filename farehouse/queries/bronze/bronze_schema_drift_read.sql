SELECT * FROM trip_records
UNION ALL BY NAME
SELECT * FROM archive
