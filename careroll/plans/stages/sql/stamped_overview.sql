SELECT facility_id, facility_name, county, license_status,
       '2024-02-01T00:00:00.123456' AS processed_at
FROM facilities
