WITH newest AS (
    SELECT *, left(file_name, -13) AS dataset,
           try_strptime(file_name[-12:-5], '%Y%m%d')::DATE AS snapshot_date
    FROM snapshot_files
    WHERE is_complete AND regexp_full_match(file_name, '.*_[0-9]{8}\.csv')
      AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY snapshot_date DESC, file_id) = 1
)
SELECT dataset, file_id, file_name, snapshot_date,
       if(file_id IS NULL, NULL, count(*) FILTER (record_text <> '')) AS record_count
FROM (FROM datasets UNION ALL SELECT 'facility_owners')
LEFT JOIN newest USING (dataset)
LEFT JOIN snapshot_records USING (file_id)
GROUP BY 1, 2, 3, 4
