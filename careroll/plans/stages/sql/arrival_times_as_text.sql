SELECT received_at AS raw_value,
       strftime(raw_value, '%Y-%m-%dT%H:%M:%S.%f') AS result,
       count(*) AS row_count
FROM facility_locations
GROUP BY 1
