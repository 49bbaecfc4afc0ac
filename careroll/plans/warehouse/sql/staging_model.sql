SELECT facility_id, facility_name, facility_type, county, zip_code, city, address, county_code,
       district_name, licensed_certified AS license_status, capacity, npi, phone,
       TIMESTAMP '2024-02-01 00:00:00.123456' AS loaded_at
FROM current_staged
