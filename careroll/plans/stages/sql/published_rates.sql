SELECT county, facility_type, compliance_rate_pct FROM current_summary
