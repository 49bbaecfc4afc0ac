SELECT licensed_certified AS raw_value,
       if(upper(raw_value) = 'LICENSED', 1, NULL) AS result,
       count(*) AS row_count
FROM facility_locations
GROUP BY 1
