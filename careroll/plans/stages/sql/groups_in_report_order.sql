SELECT county, facility_type, total_facilities FROM current_summary ORDER BY 1, 3 DESC, 2
