SELECT known['facid'] AS facid,
       known['facname'] AS facname,
       known['fac_type_code'] AS fac_type_code,
       known['county_name'] AS county_name,
       known['zip'] AS zip,
       known['city'] AS city,
       known['address'] AS address,
       known['licensed_certified'] AS licensed_certified,
       known['capacity'] AS capacity,
       known['contact_phone_number'] AS contact_phone_number,
       known['county_code'] AS county_code,
       known['district_name'] AS district_name,
       known['npi'] AS npi,
       try_cast(known['latitude'] AS DOUBLE) AS latitude,
       try_cast(known['longitude'] AS DOUBLE) AS longitude
FROM registry_records
WHERE is_newest
