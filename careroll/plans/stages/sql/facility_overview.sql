SELECT facility_id, facility_name, county, license_status FROM facilities
