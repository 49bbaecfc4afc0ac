SELECT county, facility_type, count(*) AS total_facilities, count(beds) AS with_capacity,
       coalesce(sum(beds), 0) AS total_capacity,
       coalesce(sum(beds) FILTER (licensed), 0) AS licensed_capacity,
       median(beds) AS median_capacity, max(beds) AS max_capacity
FROM facilities
WHERE county IS NOT NULL
GROUP BY 1, 2
