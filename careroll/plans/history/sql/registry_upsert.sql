SELECT facility_id, facility_name, facility_type, county, license_status,
       min(snapshot_date) OVER same AS first_seen, snapshot_date AS last_seen,
       count(*) OVER same AS snapshots_seen, next_date IS NULL AS is_listed
FROM listings JOIN calendar USING (snapshot_date)
WINDOW same AS (PARTITION BY facility_id)
QUALIFY snapshot_date = max(snapshot_date) OVER same
