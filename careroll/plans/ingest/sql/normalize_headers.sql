SELECT file_id, column_position, column_name AS raw_name, clean_name,
       count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS clashes
FROM headers
