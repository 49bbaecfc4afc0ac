SELECT * FROM facility_locations WHERE facid IS NOT NULL
