SELECT table_name AS model_name, NULL::VARCHAR AS column_name, 'non_empty' AS check_name,
       if(status = 'loaded', (rows_loaded = 0)::BIGINT, NULL) AS failures, rows_loaded > 0 AS passed
FROM raw_loads
