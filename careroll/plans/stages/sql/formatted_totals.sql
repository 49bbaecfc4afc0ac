SELECT boundary_id, area_name, total_facilities, format('{:,}', total_facilities) AS total_text
FROM counted_counties
