SELECT model_name, column_name, description, not_null_failures, unique_failures
FROM (
    SELECT 'stg_facilities' AS model_name,
           unnest(['facility_id', 'facility_name', 'facility_type', 'county', 'zip_code', 'city',
                   'address', 'county_code', 'district_name', 'license_status', 'capacity', 'npi',
                   'phone', 'loaded_at']) AS column_name
    UNION ALL
    SELECT 'mart_facility_access', unnest(['county', 'facility_type', 'total_facilities',
                                           'licensed_count', 'compliance_rate_pct'])
)
LEFT JOIN (VALUES
    ('stg_facilities', 'facility_id', 'Unique facility identifier', 0,
     (SELECT count(*) FROM (SELECT 1 FROM current_staged GROUP BY facid HAVING count(*) > 1))),
    ('stg_facilities', 'facility_name', 'Name of the facility',
     (SELECT count(*) FROM current_staged WHERE facname IS NULL), NULL),
    ('stg_facilities', 'county', 'County name in lowercase',
     (SELECT count(*) FROM current_staged WHERE county_name IS NULL), NULL),
    ('stg_facilities', 'license_status', 'Licensed or certified status',
     (SELECT count(*) FROM current_staged WHERE licensed_certified IS NULL), NULL),
    ('mart_facility_access', 'county', NULL, 0, NULL),
    ('mart_facility_access', 'total_facilities', NULL, 0, NULL)
) declared (model_name, column_name, description, not_null_failures, unique_failures)
USING (model_name, column_name)
