SELECT 'county_boundaries' AS table_name, boundary_id, statefp, area_name FROM counties
UNION ALL
SELECT 'place_features', line_id, statefp, area_name
FROM places
WHERE statefp = '06' AND polygons IS NOT NULL
