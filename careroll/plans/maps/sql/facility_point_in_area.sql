WITH containers AS (
    SELECT facility_id, boundary_id
    FROM facilities JOIN boundary_edges
      ON latitude >= least(a.y, b.y) AND latitude < greatest(a.y, b.y)
    WHERE longitude < a.x + (latitude - a.y) * (b.x - a.x) / (b.y - a.y)
    GROUP BY 1, 2
    HAVING count(*) % 2 = 1
    QUALIFY boundary_id = min(boundary_id) OVER (PARTITION BY facility_id)
)
SELECT facility_id, boundary_id, b.statefp,
       CASE WHEN coalesce(isnan(latitude) OR isnan(longitude), true) THEN 'no_point'
            WHEN boundary_id IS NULL THEN 'outside'
            WHEN c.area_key = f.area_key THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM facilities f
LEFT JOIN containers USING (facility_id)
LEFT JOIN county_boundaries b USING (boundary_id)
LEFT JOIN counties c USING (boundary_id)
