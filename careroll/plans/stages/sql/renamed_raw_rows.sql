SELECT * FROM (
    SELECT facid, facname, fac_type_code, lower(trim(county_name, ' ')), zip, city, address,
           county_code, district_name, licensed_certified, capacity, npi, contact_phone_number,
           TIMESTAMP '2024-02-01 00:00:00.123456'
    FROM current_rows
) t (facility_id, facility_name, facility_type, county, zip_code, city, address, county_code,
     district_name, license_status, capacity, npi, phone, loaded_at)
