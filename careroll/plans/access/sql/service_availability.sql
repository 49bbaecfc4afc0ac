SELECT f.county, upper(trim(type_of_service, ' ')) AS service,
       count(DISTINCT facid) AS facility_count,
       count(DISTINCT facid) FILTER (licensed) AS licensed_count,
       ((facility_count * 20000 + in_county) // (2 * in_county)) / 100 AS coverage_pct
FROM (SELECT *, count(*) OVER (PARTITION BY county) AS in_county FROM facilities) f
JOIN current_services USING (facid)
WHERE f.county IS NOT NULL AND service <> ''
GROUP BY 1, 2, in_county
