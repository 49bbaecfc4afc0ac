WITH arrivals AS (
    SELECT 'facility_locations' AS table_name, snapshot_date, received_at FROM facility_locations
    UNION ALL
    SELECT 'facility_services', snapshot_date, received_at FROM facility_services
)
SELECT table_name, snapshot_date, count(*) AS row_count,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (received_at::DATE > snapshot_date) AS late_rows,
       (last_received::DATE - snapshot_date)::INT AS max_delay_days,
       count(*) FILTER (received_at > newer_from) AS superseded_rows
FROM (
    SELECT *, (SELECT min(received_at) FROM arrivals n
               WHERE n.table_name = a.table_name AND n.snapshot_date > a.snapshot_date) AS newer_from
    FROM arrivals a
)
GROUP BY 1, 2
