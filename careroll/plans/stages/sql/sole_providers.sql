SELECT * FROM mart WHERE total_facilities = 1
