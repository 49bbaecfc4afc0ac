SELECT 'facility_locations' AS table_name, facid, snapshot_date FROM facility_locations
UNION ALL SELECT 'facility_services', facid, snapshot_date FROM facility_services
UNION ALL SELECT 'across_time', facid, NULL FROM across_time
