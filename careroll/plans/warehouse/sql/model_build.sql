SELECT * FROM (VALUES
    ('stg_facilities', 'view', NULL, (SELECT count(*) FROM current_staged), 14),
    ('mart_facility_access', 'view', 'stg_facilities',
     (SELECT count(DISTINCT (county, facility_type)) FROM current_staged WHERE county NOTNULL), 5),
    ('starter_first', 'table', NULL, 2, 1),
    ('starter_second', 'view', 'starter_first', 1, 1)
) t (model_name, "materialized", depends_on, row_count, column_count)
