SELECT snapshot_date, county, count(*) AS total_facilities,
       count(*) FILTER (licensed_certified = 'LICENSED') AS exact_count,
       count(*) FILTER (licensed) AS upper_count,
       count(*) FILTER (trim(license_status, ' ') = 'LICENSED') AS trimmed_count,
       count(*) FILTER (trim(license_status, ' ') LIKE 'LICENSED%') AS prefix_count,
       (((prefix_count - exact_count) * 20000 + total_facilities) // (2 * total_facilities)) / 100
           AS rate_gap_pct
FROM listings
WHERE county IS NOT NULL
GROUP BY 1, 2
