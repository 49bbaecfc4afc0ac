SELECT snapshot_date, county,
       count(*) FILTER (was_here) AS previous_total,
       count(*) FILTER (NOT was_here AND alone) AS opened,
       count(*) FILTER (was_here AND alone) AS closed,
       count(*) FILTER (NOT was_here AND NOT alone AND differs) AS moved_in,
       count(*) FILTER (was_here AND NOT alone AND differs) AS moved_out,
       count(*) FILTER (NOT was_here) AS total_facilities
FROM (
    SELECT snapshot_date, earlier.county AS county, true AS was_here, later IS NULL AS alone,
           earlier.county IS DISTINCT FROM later.county AS differs
    FROM steps WHERE earlier IS NOT NULL
    UNION ALL
    SELECT snapshot_date, later.county, false, earlier IS NULL,
           earlier.county IS DISTINCT FROM later.county
    FROM steps WHERE later IS NOT NULL
)
GROUP BY 1, 2
