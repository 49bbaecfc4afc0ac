WITH members AS (
    SELECT min(snapshot_date) AS cohort_date, list(snapshot_date) AS listed_on,
           first(facility_type ORDER BY snapshot_date) AS facility_type
    FROM listings
    GROUP BY facility_id
), spans AS (
    SELECT a.snapshot_date AS cohort_date, b.snapshot_date,
           list(b.snapshot_date) OVER (PARTITION BY a.snapshot_date ORDER BY b.snapshot_date) AS dates
    FROM calendar a JOIN calendar b ON b.snapshot_date >= a.snapshot_date
)
SELECT cohort_date, facility_type, snapshot_date, count(*) AS cohort_size,
       count(*) FILTER (list_contains(listed_on, snapshot_date)) AS listed_count,
       count(*) FILTER (list_has_all(listed_on, dates)) AS unbroken_count,
       ((listed_count * 20000 + cohort_size) // (2 * cohort_size)) / 100 AS retention_pct
FROM members JOIN spans USING (cohort_date)
GROUP BY 1, 2, 3
