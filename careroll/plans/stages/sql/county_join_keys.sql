SELECT table_name, raw_value,
       lower(regexp_replace(raw_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS result,
       count(*) AS row_count
FROM (SELECT 'facility_locations' AS table_name, county_name AS raw_value FROM facility_locations
      UNION ALL SELECT 'county_boundaries', area_name FROM counties)
GROUP BY 1, 2
