SELECT facid, factype, county, type_of_service, license_status, service_beds,
       TIMESTAMP '2024-02-01 00:00:00.123456' AS loaded_at
FROM current_services
