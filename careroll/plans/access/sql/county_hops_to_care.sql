WITH RECURSIVE vertices AS (
    SELECT DISTINCT boundary_id, vertex.x, vertex.y
    FROM (SELECT boundary_id, unnest(flatten(rings)) AS vertex FROM counties)
), borders AS (
    SELECT a.boundary_id, b.boundary_id AS neighbour
    FROM vertices a JOIN vertices b USING (x, y)
    GROUP BY 1, 2
    HAVING count(*) >= 2
), walks AS (
    SELECT boundary_id, facility_type, 0 AS hops
    FROM counties JOIN facilities USING (area_key) WHERE licensed
    UNION
    SELECT neighbour, facility_type, hops + 1
    FROM walks JOIN borders USING (boundary_id) WHERE hops < (SELECT count(*) FROM counties)
)
SELECT boundary_id, facility_type, min(hops) AS hops
FROM (SELECT boundary_id,
             unnest((SELECT list(DISTINCT facility_type) FROM facilities)) AS facility_type
      FROM counties)
LEFT JOIN walks USING (boundary_id, facility_type)
WHERE facility_type IS NOT NULL
GROUP BY 1, 2
