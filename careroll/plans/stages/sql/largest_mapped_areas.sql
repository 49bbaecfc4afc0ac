SELECT boundary_id, area_name, total_facilities FROM counted_counties ORDER BY 3 DESC, 1 LIMIT 10
