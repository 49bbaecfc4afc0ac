WITH counted AS (
    SELECT 'facility_locations' AS table_name, (SELECT count(*) FROM current_rows) AS row_count,
           to_json(t) AS filled
    FROM (SELECT count(COLUMNS(*))
          FROM (SELECT * REPLACE (nullif(latitude, 'NaN') AS latitude,
                                  nullif(longitude, 'NaN') AS longitude) FROM current_rows)) t
    UNION ALL
    SELECT 'facility_services', (SELECT count(*) FROM current_services), to_json(t)
    FROM (SELECT count(COLUMNS(*)) FROM current_services) t
    UNION ALL
    SELECT 'across_time', (SELECT count(*) FROM across_time), to_json(t)
    FROM (SELECT count(COLUMNS(*)) FROM across_time) t
)
SELECT table_name, column_name, list_position(json_keys(filled), column_name) AS column_position,
       row_count, row_count - (filled ->> column_name)::BIGINT AS null_count,
       ((null_count * 2000 + row_count) // nullif(2 * row_count, 0)) / 10 AS null_pct
FROM (SELECT *, unnest(json_keys(filled)) AS column_name FROM counted)
