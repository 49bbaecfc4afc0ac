SELECT snapshot_date, upper(trim(type_of_service, ' ')) AS service, count(*) AS service_rows,
       count(*) FILTER (confirmed) AS confirmed_rows,
       count(*) FILTER (NOT confirmed) AS unconfirmed_rows
FROM (
    SELECT *, EXISTS (
        FROM facility_locations l
        WHERE l.facid = s.facid AND l.snapshot_date = s.snapshot_date
          AND l.received_at BETWEEN s.received_at - INTERVAL 7 DAY AND s.received_at + INTERVAL 7 DAY
    ) AS confirmed
    FROM facility_services s
)
GROUP BY 1, 2
