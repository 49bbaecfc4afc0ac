SELECT snapshot_date, count(*) AS row_count, count(DISTINCT facid) AS facility_count,
       max(received_at) AS last_received, snapshot_date = max(snapshot_date) OVER () AS is_current
FROM facility_locations
GROUP BY 1
