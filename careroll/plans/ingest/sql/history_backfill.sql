SELECT snapshot_date,
       known['facid'] AS facid,
       known['facname'] AS facname,
       known['fac_type_code'] AS fac_type_code,
       known['county_name'] AS county_name,
       known['licensed_certified'] AS licensed_certified,
       known['npi'] AS npi,
       known['fax_number'] AS fax_number,
       known['latitude'] AS latitude
FROM registry_records
