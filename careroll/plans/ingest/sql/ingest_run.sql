SELECT dataset,
       (SELECT count(*) FROM landed_files l WHERE l.dataset = d.dataset) AS snapshots_landed,
       snapshot_date, profiled_rows, profiled_columns, columns_with_nulls,
       rows_loaded AS loaded_rows,
       (SELECT min(rows_loaded) > 0 FROM raw_loads) AS run_ok
FROM datasets d
LEFT JOIN raw_loads USING (dataset)
LEFT JOIN (
    SELECT dataset, snapshot_date,
           (SELECT count(*) FROM snapshot_records r
            WHERE r.file_id = f.file_id AND record_text <> '') AS profiled_rows,
           (SELECT count(*)::INT FROM headers h WHERE h.file_id = f.file_id) AS profiled_columns,
           (SELECT count(DISTINCT column_position)::INT FROM cells c
            WHERE c.file_id = f.file_id AND known IS NULL) AS columns_with_nulls
    FROM newest_files f
) USING (dataset)
