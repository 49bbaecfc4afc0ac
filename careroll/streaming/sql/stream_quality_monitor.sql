SELECT received_at::DATE AS arrival_day, snapshot_date, count(*) AS row_count,
       count(*) - count(facid) AS null_ids,
       count(facid) FILTER (facname IS NULL) AS null_names,
       count(facid) FILTER (county_name IS NULL) AS null_counties,
       count(facid) FILTER (licensed_certified IS NULL) AS null_statuses,
       count(*) - count(facid || facname || county_name || licensed_certified) AS failing_rows,
       ((failing_rows * 2000 + row_count) // (2 * row_count)) / 10 AS failing_pct
FROM facility_locations
GROUP BY 1, 2
