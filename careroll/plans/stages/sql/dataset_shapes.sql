SELECT 'facility_locations' AS table_name, count(*) AS row_count, 18 AS column_count
FROM current_rows
UNION ALL SELECT 'facility_services', count(*), 8 FROM current_services
UNION ALL SELECT 'across_time', count(*), 8 FROM across_time
