SELECT * FROM mart WHERE total_facilities = 1 AND licensed_count = 0
