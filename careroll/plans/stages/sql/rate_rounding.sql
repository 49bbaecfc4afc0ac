SELECT county, facility_type, 100 * licensed_count / total_facilities AS exact_rate_pct,
       compliance_rate_pct
FROM current_summary
