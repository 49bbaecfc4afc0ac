SELECT capacity AS raw_value,
       try_cast(raw_value AS FLOAT) AS result,
       count(*) AS row_count
FROM facility_locations
GROUP BY 1
