SELECT county_name AS raw_value,
       regexp_replace(raw_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS result,
       count(*) AS row_count
FROM facility_locations
GROUP BY 1
