WITH centres AS (
    SELECT boundary_id, sum(area * (o.x + a.x + b.x) / 3) / sum(area) AS centroid_x,
           sum(area * (o.y + a.y + b.y) / 3) / sum(area) AS centroid_y
    FROM (SELECT *, ((a.x - o.x) * (b.y - o.y) - (b.x - o.x) * (a.y - o.y)) / 2 AS area
          FROM boundary_edges)
    GROUP BY 1
    HAVING abs(sum(area)) >= 1e-10
), labels AS (
    SELECT boundary_id, area_name || chr(10) || format('{:,}', total_facilities) AS label,
           centroid_x, centroid_y
    FROM counted_counties LEFT JOIN centres USING (boundary_id)
    ORDER BY total_facilities DESC, boundary_id
    LIMIT 10
)
SELECT boundary_id, area_name, area_key AS county, total_facilities,
       coalesce((total_facilities - min(total_facilities) OVER ())
           / nullif(max(total_facilities) OVER () - min(total_facilities) OVER (), 0), 0) AS shade,
       label, centroid_x, centroid_y
FROM counted_counties LEFT JOIN labels USING (boundary_id)
