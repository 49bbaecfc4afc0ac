WITH pairs AS (
    SELECT dataset, snapshot_date, file_id AS new_id,
           lag(file_id) OVER (PARTITION BY dataset ORDER BY snapshot_date) AS old_id
    FROM landed_files
    QUALIFY old_id IS NOT NULL
), placed AS (
    SELECT file_id, lower(trim(column_name, ' ')) AS column_name, min(column_position) AS place
    FROM headers
    GROUP BY 1, 2
), measured AS (
    SELECT *, (SELECT count(filled) FROM cells c
               WHERE c.file_id = p.file_id AND c.column_position = p.place) AS filled
    FROM placed p
)
SELECT dataset, snapshot_date, column_name,
       CASE WHEN o.place IS NULL THEN 'added' WHEN n.place IS NULL THEN 'removed'
            ELSE 'moved' END AS change_type,
       o.place AS old_position, n.place AS new_position,
       coalesce(n.filled, o.filled) AS filled_values
FROM (FROM pairs JOIN measured ON file_id = old_id) o
FULL JOIN (FROM pairs JOIN measured ON file_id = new_id) n USING (dataset, snapshot_date, column_name)
WHERE o.place IS DISTINCT FROM n.place
