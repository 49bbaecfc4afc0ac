SELECT boundary_id, area_name, total_facilities,
       coalesce((total_facilities - min(total_facilities) OVER ())
           / nullif(max(total_facilities) OVER () - min(total_facilities) OVER (), 0), 0) AS shade
FROM counted_counties
