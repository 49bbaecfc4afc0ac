SELECT county, facility_type, total_facilities FROM current_summary
