SELECT file_id, file_name, dataset, snapshot_date, outcome,
       (SELECT count(*) FROM snapshot_records r
        WHERE r.file_id = o.file_id AND outcome = 'landed') AS records_landed
FROM (
    SELECT f.file_id, f.file_name, d.dataset, d.snapshot_date,
           CASE WHEN d.dataset IS NULL THEN 'ignored'
                WHEN l.file_id < f.file_id THEN 'skipped'
                WHEN NOT f.is_complete THEN 'failed'
                ELSE 'landed' END AS outcome
    FROM snapshot_files f
    LEFT JOIN dated_files d ON d.file_id = f.file_id
    LEFT JOIN landed_files l ON l.file_name = f.file_name
) o
