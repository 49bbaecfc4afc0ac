SELECT facility_id,
       row_number() OVER (PARTITION BY facility_id ORDER BY min(snapshot_date))::INT AS version_no,
       facility_name, facility_type, county, license_status,
       min(snapshot_date) AS valid_from, last(next_date ORDER BY snapshot_date) AS valid_to
FROM (
    SELECT *, place - row_number() OVER (
        PARTITION BY facility_id, facility_name, facility_type, county, license_status
        ORDER BY snapshot_date) AS run
    FROM listings
    JOIN (SELECT *, row_number() OVER (ORDER BY snapshot_date) AS place FROM calendar)
    USING (snapshot_date)
)
GROUP BY facility_id, facility_name, facility_type, county, license_status, run
