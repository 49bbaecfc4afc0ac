SELECT facility_id, facility_name, facility_type, county, zip_code, city, address,
       upper(licensed_certified) AS license_status, try_cast(capacity AS FLOAT) AS capacity,
       phone, county_code
FROM current_staged
