SELECT grain, county, facility_type, count(*) AS total_facilities,
       count(*) FILTER (licensed) AS licensed_count,
       ((licensed_count * 20000 + total_facilities) // (2 * total_facilities)) / 100
           AS compliance_rate_pct
FROM (
    SELECT licensed, unnest(['county_type', 'county', 'type', 'all']) AS grain,
           unnest([f.county, f.county, NULL, NULL]) AS county,
           unnest([f.facility_type, NULL, f.facility_type, NULL]) AS facility_type
    FROM facilities f
    WHERE f.county IS NOT NULL
)
GROUP BY 1, 2, 3
