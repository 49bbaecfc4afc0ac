SELECT snapshot_date, known['fac_type_code'] AS facility_type, count(*) AS total_facilities,
       count(*) FILTER (upper(known['licensed_certified']) = 'LICENSED') AS licensed_count,
       ((licensed_count * 20000 + total_facilities) // (2 * total_facilities)) / 100
           AS compliance_rate_pct
FROM (
    FROM registry_records
    WHERE known['facid'] IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY snapshot_date, known['facid'])
)
WHERE known['county_name'] IS NOT NULL
GROUP BY 1, 2
