SELECT snapshot_date AS raw_value,
       strftime(raw_value, 'facility_locations_%Y%m%d.csv') AS result,
       count(*) AS row_count
FROM facility_locations
GROUP BY 1
