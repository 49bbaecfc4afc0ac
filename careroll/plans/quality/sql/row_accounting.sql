SELECT snapshot_date, count(*) AS raw_rows,
       count(*) FILTER (fate = 'null id') AS null_id_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'no county') AS no_county_rows,
       count(*) FILTER (fate = 'no boundary') AS no_boundary_rows,
       count(*) FILTER (fate = 'mapped') AS mapped_rows
FROM (
    SELECT r.snapshot_date,
           CASE WHEN r.facid IS NULL THEN 'null id'
                WHEN l.facid IS NULL THEN 'duplicate'
                WHEN l.county IS NULL THEN 'no county'
                WHEN l.area_key IN (SELECT area_key FROM counties) THEN 'mapped'
                ELSE 'no boundary' END AS fate
    FROM facility_locations r LEFT JOIN listings l USING (src_row)
)
GROUP BY 1
