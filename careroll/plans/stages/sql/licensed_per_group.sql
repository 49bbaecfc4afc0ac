SELECT county, facility_type, licensed_count FROM current_summary
