SELECT snapshot_date, facility_id,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           if(earlier.facility_name IS DISTINCT FROM later.facility_name, 'facility_name', NULL),
           if(earlier.facility_type IS DISTINCT FROM later.facility_type, 'facility_type', NULL),
           if(earlier.county IS DISTINCT FROM later.county, 'county', NULL),
           if(earlier.license_status IS DISTINCT FROM later.license_status, 'license_status', NULL),
           if(earlier.address IS DISTINCT FROM later.address, 'address', NULL),
           if(earlier.capacity IS DISTINCT FROM later.capacity, 'capacity', NULL)
       ) END AS changed_columns
FROM steps
WHERE changed_columns IS DISTINCT FROM ''
