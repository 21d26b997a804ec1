SELECT * EXCLUDE (call_id) FROM merged_log
