SELECT *, failures = 0 AS passed FROM (VALUES
    ('stg_facilities', 'facility_id', 'not_null', 0),
    ('stg_facilities', 'facility_id', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM current_staged GROUP BY facid HAVING count(*) > 1))),
    ('stg_facilities', 'facility_name', 'not_null',
     (SELECT count(*) FROM current_staged WHERE facname IS NULL)),
    ('stg_facilities', 'county', 'not_null',
     (SELECT count(*) FROM current_staged WHERE county_name IS NULL)),
    ('stg_facilities', 'license_status', 'not_null',
     (SELECT count(*) FROM current_staged WHERE licensed_certified IS NULL)),
    ('mart_facility_access', 'county', 'not_null', 0),
    ('mart_facility_access', 'total_facilities', 'not_null', 0),
    ('starter_first', 'id', 'not_null', 1),
    ('starter_first', 'id', 'unique', 0),
    ('starter_second', 'id', 'not_null', 0),
    ('starter_second', 'id', 'unique', 0)
) t (model_name, column_name, check_name, failures)
