SELECT snapshot_date, facility_id, count(*) AS n_records
FROM staged
GROUP BY 1, 2
HAVING n_records > 1
