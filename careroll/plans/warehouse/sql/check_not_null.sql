SELECT src_row, 'facility_name' AS column_name, snapshot_date, facility_id
FROM staged WHERE facname IS NULL
UNION ALL
SELECT src_row, 'county', snapshot_date, facility_id FROM staged WHERE county_name IS NULL
UNION ALL
SELECT src_row, 'license_status', snapshot_date, facility_id
FROM staged WHERE licensed_certified IS NULL
