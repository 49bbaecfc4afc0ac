SELECT facility_id, n.snapshot_date, if(n.licensed, 'gained', 'lost') AS alert,
       o.snapshot_date AS previous_date, o.license_status AS old_status,
       n.license_status AS new_status
FROM listings n
ASOF JOIN (SELECT * EXCLUDE (facility_id) FROM listings) o
  ON o.facid = n.facid AND o.snapshot_date < n.snapshot_date
WHERE o.licensed <> n.licensed
