SELECT boundary_id, area_name, total_facilities FROM counted_counties
