SELECT lower(trim(filled['county_name'], ' ')) AS county,
       filled['fac_type_code'] AS facility_type,
       count(*) AS total_facilities,
       count(*) FILTER (upper(filled['licensed_certified']) = 'LICENSED') AS licensed_count,
       ((licensed_count * 20000 + total_facilities) // (2 * total_facilities)) / 100
           AS compliance_rate_pct
FROM (
    FROM registry_records
    WHERE is_newest AND filled['facid'] IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY filled['facid'])
)
WHERE county IS NOT NULL
GROUP BY 1, 2
