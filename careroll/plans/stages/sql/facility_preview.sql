SELECT facility_id, facility_name, county, license_status FROM facilities ORDER BY 1 LIMIT 5
