SELECT licensed_certified AS raw_value,
       upper(raw_value) AS result,
       count(*) AS row_count
FROM facility_locations
GROUP BY 1
