SELECT snapshot_date, dataset, size_bytes IS NOT NULL AS landed, size_bytes,
       ((size_bytes * 10 + 512) // 1024) / 10 AS size_kib,
       count(size_bytes) OVER (PARTITION BY snapshot_date)::INT AS datasets_landed
FROM (SELECT DISTINCT snapshot_date, unnest((SELECT list(dataset) FROM datasets)) AS dataset
      FROM landed_files)
LEFT JOIN (
    SELECT snapshot_date, dataset,
           (strlen(header_line) + 1 + coalesce(sum(strlen(record_text) + 1), 0))::BIGINT AS size_bytes
    FROM landed_files LEFT JOIN snapshot_records USING (file_id)
    GROUP BY snapshot_date, dataset, header_line
) USING (snapshot_date, dataset)
