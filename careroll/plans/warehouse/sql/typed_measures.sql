SELECT table_name, clean_name AS column_name, data_type, count(number) AS value_count,
       rows_loaded - count(known) AS missing_count,
       count(known) - count(number) AS unreadable_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (
    SELECT table_name, clean_name, data_type, rows_loaded, known,
           CASE WHEN isfinite(try_cast(known AS DOUBLE)) AND regexp_full_match(trim(known, ' '), if(
               data_type = 'bigint', '[+-]?[0-9]{1,18}',
               '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
           THEN known::DOUBLE END AS number
    FROM (VALUES ('raw_facility_locations', 'capacity', 'double'),
                 ('raw_facility_locations', 'latitude', 'double'),
                 ('raw_facility_locations', 'longitude', 'double'),
                 ('raw_across_time_summary', 'bed_count_total', 'bigint'),
                 ('raw_across_time_summary', 'occupancy.rate', 'double')
    ) measures (table_name, clean_name, data_type)
    JOIN raw_loads USING (table_name)
    JOIN headers USING (file_id, clean_name)
    LEFT JOIN cells USING (file_id, clean_name)
    WHERE status = 'loaded'
)
GROUP BY table_name, clean_name, data_type, rows_loaded
