SELECT snapshot_date, facid AS facility_id, count(*) AS service_rows,
       (SELECT max(l.snapshot_date) FROM facility_locations l
        WHERE l.facid = s.facid AND l.snapshot_date < s.snapshot_date) AS last_listed
FROM facility_services s
ANTI JOIN facility_locations USING (snapshot_date, facid)
WHERE facid IS NOT NULL
GROUP BY s.snapshot_date, s.facid
