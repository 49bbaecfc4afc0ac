SELECT file_id, column_position, column_name,
       CASE count(filled) WHEN 0 THEN 'string'
            WHEN count(try_cast(whole AS INT)) THEN 'int'
            WHEN count(try_cast(whole AS BIGINT)) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(
                filled, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')) THEN 'double'
            WHEN count(try_cast(dated AS DATE)) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(filled) AS value_count
FROM landed_files
JOIN headers USING (file_id)
LEFT JOIN (
    SELECT *, regexp_extract(filled, '^ *([+-]?[0-9]+) *$', 1) AS whole,
           regexp_extract(filled, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS dated
    FROM cells
) USING (file_id, column_position, column_name)
GROUP BY 1, 2, 3
