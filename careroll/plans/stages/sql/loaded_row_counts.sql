SELECT table_name, rows_loaded, sum(rows_loaded) OVER ()::BIGINT AS total_rows FROM raw_loads
