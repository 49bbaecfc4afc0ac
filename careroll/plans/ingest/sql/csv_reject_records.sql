WITH widths AS (
    SELECT line, len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ','))::INT AS width
    FROM (SELECT record_text AS line FROM snapshot_records
          UNION SELECT header_line FROM snapshot_files)
    WHERE line <> '' AND regexp_full_match(line || ',', '(([^",]*|"([^"]|"")*"),)+')
)
SELECT record_id, file_id,
       CASE WHEN h.width IS NULL THEN 'no_header'
            WHEN r.width IS NULL THEN 'bad_quoting'
            WHEN r.width < h.width THEN 'too_few'
            WHEN r.width > h.width THEN 'too_many' END AS reason,
       r.width AS found_fields, h.width AS expected_fields
FROM snapshot_records
LEFT JOIN snapshot_files USING (file_id)
LEFT JOIN widths r ON r.line = record_text
LEFT JOIN widths h ON h.line = header_line
WHERE record_text <> '' AND reason IS NOT NULL
