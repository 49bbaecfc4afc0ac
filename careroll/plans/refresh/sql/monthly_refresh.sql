WITH loaded AS (FROM registry_records WHERE is_newest AND known['facid'] IS NOT NULL),
present AS (
    SELECT list(clean_name) AS names FROM headers JOIN newest_files USING (file_id)
    WHERE dataset = 'facility_locations'
),
tasks (task_no, task_name, items, ok) AS (
    SELECT 1, 'land', count(*), count(*) > 0 FROM landed_files
    UNION ALL
    SELECT 2, 'load', sum(rows_loaded), min(rows_loaded) > 0 FROM raw_loads
    UNION ALL
    SELECT 3, 'transform', count(DISTINCT filled['facid']),
           (SELECT list_has_all(names, ['facid', 'facname', 'fac_type_code', 'county_name', 'zip',
                                        'city', 'address', 'licensed_certified', 'capacity',
                                        'contact_phone_number', 'county_code']) FROM present)
    FROM registry_records WHERE is_newest
    UNION ALL
    SELECT 4, 'models',
           count(DISTINCT (lower(trim(known['county_name'], ' ')), known['fac_type_code'])),
           (SELECT list_has_all(names, ['district_name', 'npi']) FROM present)
    FROM loaded WHERE known['county_name'] IS NOT NULL
    UNION ALL
    SELECT 5, 'test',
           3 * count(*) - count(known['facname']) - count(known['county_name'])
               - count(known['licensed_certified'])
               + (SELECT count(*) FROM (SELECT 1 FROM loaded GROUP BY known['facid']
                                        HAVING count(*) > 1)),
           NULL
    FROM loaded
)
SELECT task_no, task_name, status,
       CASE WHEN status = 'succeeded' OR (status = 'failed' AND task_no NOT IN (3, 4))
            THEN items::BIGINT END AS item_count
FROM (
    SELECT *, CASE WHEN task_no > min(task_no) FILTER (NOT ok) OVER () THEN 'skipped'
                   WHEN coalesce(ok, items = 0) THEN 'succeeded' ELSE 'failed' END AS status
    FROM tasks
)
