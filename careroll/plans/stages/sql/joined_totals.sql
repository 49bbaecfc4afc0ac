SELECT boundary_id, area_name, nullif(total_facilities, 0) AS total_facilities FROM counted_counties
