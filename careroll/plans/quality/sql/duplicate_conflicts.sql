SELECT facility_id, count(*) AS row_count, min(src_row) AS kept_src_row,
       count(DISTINCT [facname, fac_type_code, county_name, zip, city, address, licensed_certified,
                       capacity, contact_phone_number, county_code]) AS version_count,
       concat_ws(',',
           CASE WHEN count(DISTINCT [facname]) > 1 THEN 'facname' END,
           CASE WHEN count(DISTINCT [fac_type_code]) > 1 THEN 'fac_type_code' END,
           CASE WHEN count(DISTINCT [county_name]) > 1 THEN 'county_name' END,
           CASE WHEN count(DISTINCT [zip]) > 1 THEN 'zip' END,
           CASE WHEN count(DISTINCT [city]) > 1 THEN 'city' END,
           CASE WHEN count(DISTINCT [address]) > 1 THEN 'address' END,
           CASE WHEN count(DISTINCT [licensed_certified]) > 1 THEN 'licensed_certified' END,
           CASE WHEN count(DISTINCT [capacity]) > 1 THEN 'capacity' END,
           CASE WHEN count(DISTINCT [contact_phone_number]) > 1 THEN 'contact_phone_number' END,
           CASE WHEN count(DISTINCT [county_code]) > 1 THEN 'county_code' END
       ) AS conflict_columns
FROM current_staged
GROUP BY 1
HAVING row_count > 1
