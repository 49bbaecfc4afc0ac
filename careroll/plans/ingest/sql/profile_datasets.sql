SELECT dataset, column_position, column_name,
       CASE WHEN bool_and(regexp_full_match(known, ' *[+-]?[0-9]{1,18} *')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(
                known, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(record_id) AS row_count,
       row_count - count(known) AS null_count,
       ((null_count * 2000 + row_count) // nullif(2 * row_count, 0)) / 10 AS null_pct
FROM newest_files
JOIN headers USING (file_id)
LEFT JOIN cells USING (file_id, column_position, column_name)
GROUP BY 1, 2, 3
