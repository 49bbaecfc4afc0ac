SELECT dataset, table_name, file_name, status, rows_loaded,
       (SELECT count(*) FROM cells c
        WHERE c.file_id = l.file_id AND known IS NULL AND status = 'loaded') AS null_cells,
       CASE WHEN status = 'loaded' THEN concat_ws(',',
           (SELECT string_agg(clean_name, ',' ORDER BY column_position)
            FROM headers h WHERE h.file_id = l.file_id), 'loaded_at') END AS column_names,
       rows_loaded > 0 AS passed,
       sum(rows_loaded) OVER ()::BIGINT AS total_rows,
       min(rows_loaded) OVER () > 0 AS all_passed
FROM raw_loads l
