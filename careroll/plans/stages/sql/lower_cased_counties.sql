SELECT county_name AS raw_value,
       lower(raw_value) AS result,
       count(*) AS row_count
FROM facility_locations
GROUP BY 1
