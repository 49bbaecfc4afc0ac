WITH edges AS (
    SELECT line_id, polygon_no, ring_no, ring[1] AS o, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM place_rings
), triangles AS (
    SELECT *, ((a[1] - o[1]) * (b[2] - o[2]) - (b[1] - o[1]) * (a[2] - o[2])) / 2 AS signed
    FROM edges
), weighted AS (
    SELECT line_id, (o[1] + a[1] + b[1]) / 3 AS x, (o[2] + a[2] + b[2]) / 3 AS y,
           signed * sign(sum(signed) OVER (PARTITION BY line_id, polygon_no, ring_no))
                  * if(ring_no = 1, 1, -1) AS area
    FROM triangles
)
SELECT line_id, area_name, if(sum(area) >= 1e-10, sum(area), 0) AS planar_area,
       sum(area * x) / nullif(planar_area, 0) AS centroid_x,
       sum(area * y) / nullif(planar_area, 0) AS centroid_y
FROM places LEFT JOIN weighted USING (line_id)
WHERE polygons IS NOT NULL
GROUP BY 1, 2
