SELECT lower(trim(known['county_name'], ' ')) AS county,
       known['fac_type_code'] AS facility_type,
       count(*) AS total_facilities,
       count(*) FILTER (known['licensed_certified'] = 'LICENSED') AS licensed_count,
       ((licensed_count * 20000 + total_facilities) // (2 * total_facilities)) / 100
           AS compliance_rate_pct
FROM registry_records
WHERE is_newest AND known['facid'] IS NOT NULL AND county IS NOT NULL
  AND (SELECT min(rows_loaded) > 0 FROM raw_loads)
GROUP BY 1, 2
