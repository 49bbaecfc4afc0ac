SELECT boundary_id, area_name, total_facilities,
       area_name || chr(10) || format('{:,}', total_facilities) AS label
FROM counted_counties
