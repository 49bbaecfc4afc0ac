SELECT facility_id, effective_date, event_count, snapshot_date, l.facid IS NOT NULL AS was_listed,
       county, facility_type, license_status
FROM (
    SELECT facid AS facility_id, effective_date, count(*) AS event_count,
           (SELECT max(c.snapshot_date) FROM calendar c
            WHERE c.snapshot_date <= effective_date) AS snapshot_date
    FROM across_time
    WHERE facid IS NOT NULL AND effective_date IS NOT NULL
    GROUP BY 1, 2
)
LEFT JOIN listings l USING (facility_id, snapshot_date)
