SELECT * EXCLUDE (received_at, latitude, longitude) FROM facility_locations
