SELECT src_row,
       array_to_string(list_filter(json_keys(content), lambda name: (content ->> name) IS NULL), ',')
           AS missing_columns
FROM (
    SELECT src_row, to_json(t) AS content
    FROM (SELECT * REPLACE (nullif(latitude, 'NaN') AS latitude,
                            nullif(longitude, 'NaN') AS longitude) FROM facility_locations) t
)
